SELECT event_date AS day, CAST(count(*) AS BIGINT) AS errors
FROM day_events WHERE event_name = 'api_error' GROUP BY event_date ORDER BY day
