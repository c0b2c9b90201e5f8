-- Current candles at the 30 one-minute keys ending at 2024-05-02 00:00 UTC.
SELECT * FROM ({current_candles_any})
WHERE "timestamp" BETWEEN 1714608000000 - 29 * 60000 AND 1714608000000 AND "timestamp" % 60000 = 0
