, d AS (SELECT event_date AS day, count(*) AS events FROM day_events GROUP BY event_date),
x AS (SELECT day, CAST(events AS DOUBLE) AS y, CAST(day - min(day) OVER () AS DOUBLE) AS x FROM d),
f AS (SELECT regr_slope(y, x) AS a, regr_intercept(y, x) AS b, max(x) AS xl, max(day) AS ld FROM x HAVING count(*) >= 4),
p AS (SELECT h, greatest(a * (xl + h) + b, 0.0) AS v FROM f, range(1, 8) t(h))
SELECT CAST(trunc(sum(v)) AS BIGINT) AS total, avg(v) AS daily_avg,
  max(v) FILTER (WHERE h = 7) - max(v) FILTER (WHERE h = 1) AS trend,
  CASE WHEN max(v) FILTER (WHERE h = 7) - max(v) FILTER (WHERE h = 1) >= 0 THEN 'up' ELSE 'down' END AS direction
FROM p HAVING count(*) > 0
