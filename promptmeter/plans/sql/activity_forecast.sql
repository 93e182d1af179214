, d AS (
  SELECT event_date AS day, count(*) AS events, count(DISTINCT user_id) AS active_users,
         count(DISTINCT session_id) AS active_sessions
  FROM day_events GROUP BY event_date),
s AS (
  UNPIVOT d ON events, active_users, active_sessions INTO NAME metric VALUE v),
x AS (SELECT metric, day, CAST(v AS DOUBLE) AS y, CAST(day - min(day) OVER (PARTITION BY metric) AS DOUBLE) AS x FROM s),
f AS (SELECT metric, regr_slope(y, x) AS a, regr_intercept(y, x) AS b, max(x) AS xl, max(day) AS ld, count(*) AS n
      FROM x GROUP BY metric HAVING count(*) >= 4)
SELECT metric, CAST(ld + CAST(h AS INTEGER) AS DATE) AS day, greatest(a * (xl + h) + b, 0.0) AS forecast
FROM f, range(1, 8) t(h) ORDER BY metric, day
