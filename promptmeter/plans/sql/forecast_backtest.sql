, d AS (SELECT event_date AS day, count(*) AS events FROM day_events GROUP BY event_date),
x AS (SELECT day, events, CAST(events AS DOUBLE) AS y, CAST(day - min(day) OVER () AS DOUBLE) AS x FROM d),
c AS (SELECT day AS cutoff, x AS xc, (SELECT max(day) FROM d) AS last_day,
        (SELECT count(*) FROM x x2 WHERE x2.day <= x.day) AS n FROM x),
f AS (SELECT c.cutoff, c.xc, c.last_day, regr_slope(x.y, x.x) AS a, regr_intercept(x.y, x.x) AS b
      FROM c JOIN x ON x.day <= c.cutoff WHERE c.n >= 4 AND c.cutoff < c.last_day
      GROUP BY c.cutoff, c.xc, c.last_day),
p AS (SELECT cutoff, CAST(h AS INTEGER) AS h, CAST(cutoff + CAST(h AS INTEGER) AS DATE) AS day, last_day,
        greatest(a * (xc + h) + b, 0.0) AS forecast FROM f, range(1, 8) t(h))
SELECT p.cutoff, p.h, p.day, p.forecast,
  CASE WHEN p.day <= p.last_day THEN CAST(d.events AS BIGINT) END AS actual,
  abs(p.forecast - CASE WHEN p.day <= p.last_day THEN d.events END) AS abs_error
FROM p LEFT JOIN d ON d.day = p.day ORDER BY cutoff, h
