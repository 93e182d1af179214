SELECT log_id, log_ts, message, reason FROM classified WHERE reason IS NOT NULL
