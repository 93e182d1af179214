, a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_ts) AS DATE) AS week FROM events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM a GROUP BY user_id),
size AS (SELECT cohort_week, count(*) AS users FROM c GROUP BY cohort_week),
grid AS (SELECT s.cohort_week, s.users, CAST(w.week AS DATE) AS week FROM size s,
  (SELECT unnest(generate_series((SELECT min(week) FROM a)::TIMESTAMP, (SELECT max(week) FROM a)::TIMESTAMP, INTERVAL 7 DAY)) AS week) w WHERE w.week >= s.cohort_week),
active AS (SELECT c.cohort_week, a.week, count(*) AS n FROM a JOIN c USING (user_id) GROUP BY c.cohort_week, a.week)
SELECT g.cohort_week, CAST((g.week - g.cohort_week) / 7 AS INTEGER) AS week_no, CAST(g.users AS BIGINT) AS users,
  CAST(coalesce(x.n, 0) AS BIGINT) AS active_users,
  CAST(round(CAST(100.0 * coalesce(x.n, 0) / g.users AS DECIMAL(38,10)), 2) AS DOUBLE) AS retention_pct
FROM grid g LEFT JOIN active x ON x.cohort_week = g.cohort_week AND x.week = g.week
