, d AS (SELECT event_date, count(DISTINCT log_id) AS n FROM day_events WHERE event_name = 'api_request' GROUP BY event_date)
SELECT CAST(count(*) AS BIGINT) AS days, CAST(avg(n) AS DOUBLE) AS avg_per_day FROM d
