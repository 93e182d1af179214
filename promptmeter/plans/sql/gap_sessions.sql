, e AS (SELECT user_id, session_id, event_ts, log_id FROM events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
l AS (SELECT *, lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, log_id) AS p FROM e),
s AS (SELECT *, sum(CASE WHEN p IS NULL OR event_ts - p > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY event_ts, log_id ROWS UNBOUNDED PRECEDING) AS sid
      FROM l)
SELECT user_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, CAST(count(*) AS BIGINT) AS events,
  CAST(count(DISTINCT session_id) AS BIGINT) AS client_sessions
FROM s GROUP BY user_id, sid
