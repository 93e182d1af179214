, d AS (SELECT model, event_date AS day, CAST(coalesce(sum(cost_usd), 0) AS DOUBLE) AS y
        FROM sel_requests WHERE event_date IS NOT NULL GROUP BY model, event_date),
x AS (SELECT model, day, y, CAST(day - min(day) OVER (PARTITION BY model) AS DOUBLE) AS x FROM d),
f AS (SELECT model, regr_slope(y, x) AS a, regr_intercept(y, x) AS b, max(x) AS xl, max(day) AS ld
      FROM x GROUP BY model HAVING count(*) >= 4)
SELECT model, CAST(ld + CAST(h AS INTEGER) AS DATE) AS day, greatest(a * (xl + h) + b, 0.0) AS forecast
FROM f, range(1, 8) t(h) ORDER BY model, day
