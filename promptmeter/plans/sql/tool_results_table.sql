SELECT log_id, tool_name, success, duration_ms, decision_source, decision_type, tool_result_size_bytes FROM results
