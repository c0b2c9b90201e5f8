-- Current candles at the 20 one-minute keys ending at now floored to 20 minutes.
SELECT * FROM ({current_candles_any})
WHERE "timestamp" BETWEEN 1714608000000 - 1714608000000 % 1200000 - 19 * 60000
                      AND 1714608000000 - 1714608000000 % 1200000
  AND "timestamp" % 60000 = 0
