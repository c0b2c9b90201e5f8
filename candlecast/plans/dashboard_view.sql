-- Dashboard candles with their direction.
SELECT *, CASE WHEN close > open THEN 'up' WHEN open > close THEN 'down' ELSE 'flat' END AS direction
FROM ({current_candles_any})
WHERE "timestamp" BETWEEN 1714608000000 - 1714608000000 % 1200000 - 19 * 60000
                      AND 1714608000000 - 1714608000000 % 1200000
  AND "timestamp" % 60000 = 0
