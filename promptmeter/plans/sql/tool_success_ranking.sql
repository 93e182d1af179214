SELECT tool_name AS tool,
  CAST(round(CAST(100.0 * count(*) FILTER (WHERE lower(success) = 'true') / count(*) AS DECIMAL(38,10)), 2) AS DOUBLE) AS success_rate
FROM results GROUP BY tool_name ORDER BY success_rate, tool NULLS FIRST
