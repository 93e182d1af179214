SELECT tool_name AS tool,
  CAST(count(*) FILTER (WHERE lower(decision) = 'accept') AS BIGINT) AS accepted,
  CAST(count(*) FILTER (WHERE lower(decision) = 'reject') AS BIGINT) AS rejected
FROM decisions GROUP BY tool_name ORDER BY accepted DESC, tool NULLS FIRST LIMIT 15
