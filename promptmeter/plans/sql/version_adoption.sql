, e AS (SELECT * FROM events WHERE event_ts IS NOT NULL),
du AS (SELECT event_date, count(DISTINCT user_id) AS du FROM e GROUP BY event_date),
per AS (SELECT event_date, scope_version, count(*) AS events, count(DISTINCT user_id) AS active_users
        FROM e GROUP BY event_date, scope_version)
SELECT per.event_date AS day, scope_version, CAST(events AS BIGINT) AS events, CAST(active_users AS BIGINT) AS active_users,
  CASE WHEN du > 0 THEN CAST(round(CAST(100.0 * active_users / du AS DECIMAL(38,10)), 2) AS DOUBLE) END AS user_share_pct
FROM per JOIN du USING (event_date) ORDER BY day, scope_version NULLS FIRST
