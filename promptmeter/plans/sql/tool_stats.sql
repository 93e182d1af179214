SELECT tool_name AS tool, CAST(count(*) AS BIGINT) AS runs,
  CAST(count(*) FILTER (WHERE lower(success) = 'true') AS BIGINT) AS success,
  CAST(round(CAST(100.0 * count(*) FILTER (WHERE lower(success) = 'true') / count(*) AS DECIMAL(38,10)), 2) AS DOUBLE) AS success_rate,
  CAST(round(CAST(avg(duration_ms) / 1000 AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_latency_s,
  CAST(round(CAST(max(duration_ms) / 1000 AS DECIMAL(38,10)), 2) AS DOUBLE) AS max_latency_s,
  CAST(round(CAST(avg(tool_result_size_bytes) / 1024 AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_size_kb
FROM results GROUP BY tool_name ORDER BY runs DESC, tool NULLS FIRST
