SELECT json_extract_string(j, '$.resource."os.type"') AS os_type,
  json_extract_string(j, '$.resource."host.arch"') AS host_arch, terminal_type,
  CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
  CAST(count(DISTINCT log_id) AS BIGINT) AS events
FROM flat GROUP BY ALL ORDER BY users DESC, os_type NULLS FIRST, host_arch NULLS FIRST, terminal_type NULLS FIRST
