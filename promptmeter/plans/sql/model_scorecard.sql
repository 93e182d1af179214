, s AS (
  SELECT model, count(*) AS requests,
    coalesce(CAST(round(sum(cost_usd), 2) AS DOUBLE), 0) AS cost_usd,
    CAST(round(CAST(avg(duration_ms) / 1000 AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_latency_s,
    CAST(round(CAST(avg(input_tokens) AS DECIMAL(38,10)), 0) AS DOUBLE) AS avg_input_tok,
    CAST(round(CAST(avg(output_tokens) AS DECIMAL(38,10)), 0) AS DOUBLE) AS avg_output_tok
  FROM sel_requests GROUP BY model),
e AS (SELECT model, count(*) AS errors FROM sel_errors GROUP BY model)
SELECT s.model, CAST(requests AS BIGINT) AS requests, cost_usd,
  coalesce(avg_latency_s, 0) AS avg_latency_s, coalesce(avg_input_tok, 0) AS avg_input_tok,
  coalesce(avg_output_tok, 0) AS avg_output_tok, CAST(coalesce(errors, 0) AS BIGINT) AS errors,
  CAST(round(CAST(100.0 * coalesce(errors, 0) / requests AS DECIMAL(38,10)), 2) AS DOUBLE) AS error_rate_pct
FROM s LEFT JOIN e USING (model) ORDER BY requests DESC, model
