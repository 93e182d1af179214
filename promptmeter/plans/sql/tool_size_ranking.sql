SELECT * FROM (
  SELECT tool_name AS tool, CAST(round(CAST(avg(tool_result_size_bytes) / 1024 AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_size_kb
  FROM results GROUP BY tool_name)
WHERE avg_size_kb > 0 ORDER BY avg_size_kb DESC, tool
