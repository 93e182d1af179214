SELECT model, CAST(count(*) AS BIGINT) AS requests,
  coalesce(CAST(round(sum(cost_usd), 2) AS DOUBLE), 0) AS cost_usd,
  CAST(round(CAST(avg(duration_ms) / 1000 AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_latency_s,
  CAST(round(CAST(avg(input_tokens) AS DECIMAL(38,10)), 0) AS DOUBLE) AS avg_input_tok,
  CAST(round(CAST(avg(output_tokens) AS DECIMAL(38,10)), 0) AS DOUBLE) AS avg_output_tok
FROM sel_requests GROUP BY model ORDER BY requests DESC, model
