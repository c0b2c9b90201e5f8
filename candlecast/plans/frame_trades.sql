-- Trades of trade update frames: one per data element, seq = frame_id * 1000 + position.
SELECT product_id, price, volume, timestamp_ms, seq FROM (
    SELECT json_extract_string(el, '$.symbol') AS product_id,
           TRY_CAST(json_extract_string(el, '$.price') AS DOUBLE) AS price,
           TRY_CAST(json_extract_string(el, '$.qty') AS DOUBLE) AS volume,
           epoch_us(TRY_CAST(json_extract_string(el, '$.timestamp') AS TIMESTAMPTZ)) // 1000 AS timestamp_ms,
           frame_id * 1000 + pos AS seq
    FROM (
        SELECT frame_id, unnest(json_extract(payload, '$.data[*]')) AS el,
               generate_subscripts(json_extract(payload, '$.data[*]'), 1) - 1 AS pos
        FROM live_frames
        WHERE json_valid(payload) AND json_extract_string(payload, '$.channel') = 'trade'
          AND json_extract_string(payload, '$.type') = 'update'
    )
) WHERE product_id IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL AND timestamp_ms IS NOT NULL
