, c AS (SELECT * FROM sel_requests
        WHERE input_tokens IS NOT NULL AND cache_read_tokens IS NOT NULL AND cache_creation_tokens IS NOT NULL),
per AS (SELECT model, coalesce(sum(input_tokens), 0) AS i, coalesce(sum(cache_read_tokens), 0) AS r,
               coalesce(sum(cache_creation_tokens), 0) AS w FROM c GROUP BY model),
n AS (SELECT model, count(*) AS requests FROM sel_requests GROUP BY model)
SELECT n.model, CAST(n.requests AS BIGINT) AS requests, CAST(coalesce(i, 0) AS BIGINT) AS input_tokens,
  CAST(coalesce(r, 0) AS BIGINT) AS cache_read_tokens, CAST(coalesce(w, 0) AS BIGINT) AS cache_creation_tokens,
  CASE WHEN coalesce(i + r + w, 0) > 0 THEN CAST(round(CAST(100.0 * r / (i + r + w) AS DECIMAL(38,10)), 2) AS DOUBLE) END
    AS cache_read_share_pct
FROM n LEFT JOIN per USING (model) ORDER BY requests DESC, model
