SELECT CAST(count(*) AS BIGINT) AS total_requests,
  coalesce(CAST(round(sum(cost_usd), 2) AS DOUBLE), 0) AS total_cost,
  coalesce(CAST(round(CAST(sum(input_tokens) / 1000000 AS DECIMAL(38,10)), 2) AS DOUBLE), 0) AS input_M,
  coalesce(CAST(round(CAST(sum(output_tokens) / 1000000 AS DECIMAL(38,10)), 2) AS DOUBLE), 0) AS output_M,
  coalesce(CAST(round(CAST(sum(cache_read_tokens) / 1000000000 AS DECIMAL(38,10)), 2) AS DOUBLE), 0) AS cache_read_B,
  coalesce(CAST(round(CAST(avg(duration_ms) / 1000 AS DECIMAL(38,10)), 2) AS DOUBLE), 0) AS avg_latency_s
FROM sel_requests
