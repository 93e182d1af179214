SELECT log_id, model, error, status_code, attempt, duration_ms FROM errors
