-- Trades of successful history pages, seq = page_id * 1000 + position.
SELECT product_id, price, volume, timestamp_ms, seq FROM (
    SELECT product_id,
           TRY_CAST(json_extract_string(el, '$[0]') AS DOUBLE) AS price,
           TRY_CAST(json_extract_string(el, '$[1]') AS DOUBLE) AS volume,
           CAST(trunc(TRY_CAST(json_extract_string(el, '$[2]') AS DECIMAL(38, 9)) * 1000) AS BIGINT) AS timestamp_ms,
           page_id * 1000 + pos AS seq
    FROM (
        SELECT page_id, product_id,
               unnest(CAST(json_extract(body, '$.result."' || product_id || '"') AS JSON[])) AS el,
               generate_subscripts(CAST(json_extract(body, '$.result."' || product_id || '"') AS JSON[]), 1) - 1 AS pos
        FROM history_pages
        WHERE json_valid(body) AND coalesce(json_array_length(json_extract(body, '$.error')), 0) = 0
    )
) WHERE price IS NOT NULL AND volume IS NOT NULL AND timestamp_ms IS NOT NULL
