, per AS (
  SELECT split_part(model, '-', 1) AS family, count(*) AS requests, coalesce(sum(cost_usd), 0) AS cost
  FROM sel_requests GROUP BY 1)
SELECT family, CAST(requests AS BIGINT) AS requests, CAST(round(cost, 2) AS DOUBLE) AS cost_usd,
  coalesce(CAST(round(CAST(100.0 * requests / sum(requests) OVER () AS DECIMAL(38,10)), 2) AS DOUBLE), 0) AS request_share_pct,
  CASE WHEN sum(cost) OVER () = 0 THEN 0.0
       ELSE CAST(round(CAST(100 * cost / sum(cost) OVER () AS DECIMAL(38,10)), 2) AS DOUBLE) END AS cost_share_pct
FROM per ORDER BY cost_usd DESC, family
