, k AS (
  SELECT coalesce(CAST(round(CAST(sum(input_tokens) / 1000000 AS DECIMAL(38,10)), 2) AS DOUBLE), 0) AS i,
         coalesce(CAST(round(CAST(sum(output_tokens) / 1000000 AS DECIMAL(38,10)), 2) AS DOUBLE), 0) AS o,
         coalesce(CAST(round(CAST(sum(cache_read_tokens) / 1000000000 AS DECIMAL(38,10)), 2) AS DOUBLE), 0) AS c
  FROM sel_requests)
SELECT token_type, volume, unit FROM (
  SELECT 0 AS n, 'Input' AS token_type, i AS volume, 'M' AS unit FROM k
  UNION ALL SELECT 1, 'Output', o, 'M' FROM k
  UNION ALL SELECT 2, 'Cache read (B)', c, 'B' FROM k) ORDER BY n
