SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(DISTINCT session_id) AS BIGINT) AS sessions
FROM day_events
