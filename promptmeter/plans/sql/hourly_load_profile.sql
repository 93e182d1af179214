SELECT CAST(isodow(event_ts) AS INTEGER) AS weekday, CAST(hour(event_ts) AS INTEGER) AS hour,
  CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
  CAST(count(DISTINCT event_date) AS BIGINT) AS days
FROM events WHERE event_ts IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
