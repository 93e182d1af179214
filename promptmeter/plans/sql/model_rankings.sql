, s AS (
  SELECT model, count(*) AS requests,
    coalesce(CAST(round(sum(cost_usd), 2) AS DOUBLE), 0) AS cost_usd,
    coalesce(CAST(round(CAST(avg(duration_ms) / 1000 AS DECIMAL(38,10)), 2) AS DOUBLE), 0) AS avg_latency_s
  FROM sel_requests GROUP BY model),
e AS (SELECT model, count(*) AS errors FROM sel_errors GROUP BY model),
c AS (
  SELECT s.*, CAST(round(CAST(100.0 * coalesce(errors, 0) / requests AS DECIMAL(38,10)), 2) AS DOUBLE) AS err
  FROM s LEFT JOIN e USING (model))
SELECT 'cost' AS measure, model, CAST(row_number() OVER (ORDER BY cost_usd, model) AS INTEGER) AS rank, cost_usd AS value FROM c
UNION ALL
SELECT 'latency', model, CAST(row_number() OVER (ORDER BY avg_latency_s, model) AS INTEGER), avg_latency_s FROM c
UNION ALL
SELECT 'error_rate', model, CAST(row_number() OVER (ORDER BY err DESC, model) AS INTEGER), err FROM c
