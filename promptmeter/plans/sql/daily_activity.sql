SELECT event_date AS day, CAST(count(*) AS BIGINT) AS events,
  CAST(count(DISTINCT user_id) AS BIGINT) AS active_users, CAST(count(DISTINCT session_id) AS BIGINT) AS active_sessions
FROM day_events GROUP BY event_date ORDER BY day
