SELECT tool_name AS tool, CAST(count(*) AS BIGINT) AS runs FROM results GROUP BY tool_name
ORDER BY runs DESC, tool NULLS FIRST LIMIT 15
