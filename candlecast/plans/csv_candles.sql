-- Readable CSV candle lines, one per (product_id, timestamp): last file name, then highest line.
WITH l AS (
    SELECT file_name, line_no, trim(regexp_replace(line, '\r$', ''), ' ') AS t FROM candle_csv
), f AS (
    SELECT file_name, line_no, string_split(t, ',') AS p FROM l
    WHERE t <> '' AND t <> 'timestamp,open,high,low,close,product_id,volume,vwap'
), typed AS (
    SELECT file_name, line_no, len(p) AS n,
           CASE WHEN regexp_full_match(trim(p[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[1]) AS BIGINT) END AS "timestamp",
           CASE WHEN regexp_full_match(trim(p[2]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(p[2]) AS DOUBLE) END AS open,
           CASE WHEN regexp_full_match(trim(p[3]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(p[3]) AS DOUBLE) END AS high,
           CASE WHEN regexp_full_match(trim(p[4]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(p[4]) AS DOUBLE) END AS low,
           CASE WHEN regexp_full_match(trim(p[5]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(p[5]) AS DOUBLE) END AS close,
           regexp_replace(p[6], '^"(.*)"$', '\1') AS product_id,
           CASE WHEN regexp_full_match(trim(p[7]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(p[7]) AS DOUBLE) END AS volume,
           lower(trim(p[8])) IN ('nan', '') AS vwap_null,
           CASE WHEN regexp_full_match(trim(p[8]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(p[8]) AS DOUBLE) END AS vwap
    FROM f
), ok AS (
    SELECT * FROM typed
    WHERE n = 8 AND "timestamp" IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
      AND close IS NOT NULL AND volume IS NOT NULL AND product_id IS NOT NULL AND (vwap IS NOT NULL OR vwap_null)
)
SELECT product_id, "timestamp", open, high, low, close, volume, vwap FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, "timestamp" ORDER BY file_name DESC, line_no DESC) AS rn FROM ok
) WHERE rn = 1
