-- Topic trades of the 90 days up to the last UTC midnight before 2024-05-02 00:00, bounds inclusive.
SELECT * FROM ({trade_messages})
WHERE timestamp_ms BETWEEN 1714608000000 - 90 * CAST(86400000 AS BIGINT) AND 1714608000000
