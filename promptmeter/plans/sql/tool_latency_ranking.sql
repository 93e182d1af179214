SELECT * FROM (
  SELECT tool_name AS tool, CAST(round(CAST(avg(duration_ms) / 1000 AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_latency_s
  FROM results GROUP BY tool_name)
WHERE avg_latency_s > 0 ORDER BY avg_latency_s DESC, tool
