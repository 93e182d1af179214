SELECT coalesce(min(event_date), current_date) AS min_day, coalesce(max(event_date), current_date) AS max_day
FROM events
