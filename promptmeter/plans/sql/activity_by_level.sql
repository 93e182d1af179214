SELECT u.user_level AS level, CAST(count(*) AS BIGINT) AS events,
  CAST(count(DISTINCT e.user_id) AS BIGINT) AS active_users,
  CAST(round(CAST(count(*) / count(DISTINCT e.user_id) AS DECIMAL(38,10)), 1) AS DOUBLE) AS events_per_user
FROM day_events e JOIN users u ON e.user_id = u.user_id
WHERE u.user_practice IS NOT NULL
GROUP BY u.user_level ORDER BY level NULLS FIRST
