, a AS (
  SELECT u.user_practice AS practice, count(DISTINCT e.user_id) AS active_users
  FROM day_events e JOIN users u ON e.user_id = u.user_id
  WHERE u.user_practice IS NOT NULL GROUP BY u.user_practice)
SELECT practice, CAST(active_users AS BIGINT) AS active_users,
  CAST(round(CAST(100.0 * active_users / sum(active_users) OVER () AS DECIMAL(38,10)), 2) AS DOUBLE) AS share_pct
FROM a ORDER BY active_users DESC, practice
