-- Every trade message checked: unparsable, missing_field, bad_type, bad_time
-- (first failing check), typed fields only on valid messages.
WITH j AS (
    SELECT message_id, CASE WHEN json_valid(value) THEN value END AS doc FROM trade_messages
), f AS (
    SELECT message_id,
           json_type(doc) = 'OBJECT' AS is_object,
           json_extract_string(doc, '$.product_id') AS pid,
           json_type(doc, '$.product_id') AS pid_type,
           json_extract_string(doc, '$.price') AS price_t,
           json_extract_string(doc, '$.volume') AS volume_t,
           json_extract_string(doc, '$.timestamp_ms') AS ts_t
    FROM j
), c AS (
    SELECT *, TRY_CAST(price_t AS DOUBLE) AS price, TRY_CAST(volume_t AS DOUBLE) AS volume,
           TRY_CAST(ts_t AS DECIMAL(38, 9)) AS ts
    FROM f
), r AS (
    SELECT *,
           CASE WHEN NOT coalesce(is_object, false) THEN 'unparsable'
                WHEN pid IS NULL OR price_t IS NULL OR volume_t IS NULL OR ts_t IS NULL THEN 'missing_field'
                WHEN pid_type <> 'VARCHAR' OR price IS NULL OR volume IS NULL OR ts IS NULL THEN 'bad_type'
                WHEN ts <> floor(ts) OR ts < 0 OR ts > 1714608000000 THEN 'bad_time'
           END AS reason
    FROM c
)
SELECT message_id, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN pid END AS product_id,
       CASE WHEN reason IS NULL THEN price END AS price,
       CASE WHEN reason IS NULL THEN volume END AS volume,
       CASE WHEN reason IS NULL THEN CAST(ts AS BIGINT) END AS timestamp_ms,
       CASE WHEN reason IS NULL THEN message_id END AS seq
FROM r
