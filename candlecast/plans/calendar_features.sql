-- Monday-0 weekday, hour and minute of each current candle in UTC.
SELECT product_id, "timestamp",
       CAST((dayofweek(make_timestamp("timestamp" * 1000)) + 6) % 7 AS INTEGER) AS day_of_week,
       CAST(hour(make_timestamp("timestamp" * 1000)) AS INTEGER) AS hour_of_day,
       CAST(minute(make_timestamp("timestamp" * 1000)) AS INTEGER) AS minute_of_hour
FROM ({current_candles})
