SELECT log_id, log_ts, message FROM log_events
