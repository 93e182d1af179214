, calls AS (
  SELECT DISTINCT log_id, message, organization_id AS org, event_ts AS t, event_ts + duration_ms * INTERVAL 1 MILLISECOND AS e
  FROM typed WHERE body = 'code_agent.api_request' AND event_ts IS NOT NULL AND duration_ms > 0),
limited AS (
  SELECT DISTINCT log_id, message, organization_id AS org, event_ts AS t
  FROM typed WHERE body = 'code_agent.api_error' AND event_ts IS NOT NULL AND status_code = '429'),
-- Every hour that a call touches, and every instant at which the number in flight can be highest.
hours AS (
  SELECT DISTINCT org, unnest(generate_series(date_trunc('hour', t), e - INTERVAL 1 MILLISECOND, INTERVAL 1 HOUR)) AS h FROM calls),
instants AS (SELECT org, h, h AS instant FROM hours UNION SELECT org, date_trunc('hour', t), t FROM calls),
flights AS (
  SELECT i.org, i.h, i.instant, count(*) AS n FROM instants i JOIN calls c ON c.org IS NOT DISTINCT FROM i.org AND c.t <= i.instant AND c.e > i.instant
  GROUP BY i.org, i.h, i.instant),
peaks AS (SELECT org, h, max(n) AS n, arg_min(instant, (-n, instant)) AS first FROM flights GROUP BY org, h),
counts AS (
  SELECT org, h, sum(s) AS s, sum(l) AS l FROM (
    SELECT org, date_trunc('hour', t) AS h, 1 AS s, 0 AS l FROM calls UNION ALL SELECT org, date_trunc('hour', t), 0, 1 FROM limited)
  GROUP BY org, h),
keys AS (SELECT org, h FROM peaks UNION SELECT org, h FROM counts)
SELECT k.org AS organization_id, k.h AS hour_start, CAST(coalesce(c.s, 0) AS BIGINT) AS started,
  CAST(coalesce(p.n, 0) AS BIGINT) AS peak_in_flight, p.first AS peak_ts, CAST(coalesce(c.l, 0) AS BIGINT) AS rate_limited
FROM keys k
LEFT JOIN peaks p ON p.org IS NOT DISTINCT FROM k.org AND p.h = k.h
LEFT JOIN counts c ON c.org IS NOT DISTINCT FROM k.org AND c.h = k.h
