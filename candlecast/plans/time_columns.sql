-- Readable time columns of every logged candle write.
SELECT write_seq, "timestamp", make_timestamp("timestamp" * 1000) AS dt,
       strftime(make_timestamp("timestamp" * 1000), '%Y-%m-%d %H:%M:%S') AS date_text,
       epoch_ms(written_at) AS written_ms
FROM candle_log
