SELECT r.os_type, t.tool_name, CAST(count(*) AS BIGINT) AS runs, CAST(count(*) FILTER (lower(t.success) = 'true') AS BIGINT) AS successes
FROM results t JOIN events e ON e.log_id = t.log_id
JOIN (SELECT DISTINCT session_id, json_extract_string(j, '$.resource."os.type"') AS os_type FROM flat) r ON r.session_id = e.session_id
GROUP BY r.os_type, t.tool_name
