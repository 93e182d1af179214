, per AS (SELECT model, coalesce(round(sum(cost_usd), 2), 0) AS c FROM sel_requests GROUP BY model)
SELECT model, CAST(c AS DOUBLE) AS cost_usd,
  CASE WHEN sum(c) OVER () = 0 THEN 0.0
       ELSE CAST(round(CAST(100 * c / sum(c) OVER () AS DECIMAL(38,10)), 2) AS DOUBLE) END AS share_pct
FROM per ORDER BY cost_usd DESC, model
