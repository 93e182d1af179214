SELECT log_id, tool_name, source, decision FROM decisions
