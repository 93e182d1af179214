SELECT event_date AS day, CAST(count(DISTINCT log_id) AS BIGINT) AS events
FROM day_events WHERE event_name = 'api_request' GROUP BY event_date ORDER BY day
