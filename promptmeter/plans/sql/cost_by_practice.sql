, r AS (SELECT * FROM sel_requests WHERE event_date IS NOT NULL)
SELECT u.user_practice AS practice, CAST(count(*) AS BIGINT) AS requests,
  CAST(round(coalesce(sum(r.cost_usd), 0), 2) AS DOUBLE) AS cost_usd,
  CAST(count(DISTINCT r.user_id) AS BIGINT) AS users,
  CAST(round(CAST(coalesce(sum(r.cost_usd), 0) / count(DISTINCT r.user_id) AS DECIMAL(38,10)), 2) AS DOUBLE) AS cost_per_user
FROM r JOIN users u ON r.user_id = u.user_id
WHERE u.user_practice IS NOT NULL
GROUP BY u.user_practice ORDER BY cost_usd DESC, practice
