, per AS (SELECT tool_name AS tool, count(*) AS runs FROM results GROUP BY tool_name)
SELECT g.tool_group, CAST(sum(runs) AS BIGINT) AS runs
FROM per LEFT JOIN tool_groups g ON per.tool = g.tool_name
GROUP BY g.tool_group ORDER BY runs DESC, tool_group NULLS FIRST
