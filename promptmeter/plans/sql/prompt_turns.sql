, ev AS (
  SELECT DISTINCT log_id, message, session_id, event_ts, body, prompt_length, cost_usd
  FROM typed WHERE session_id IS NOT NULL AND event_ts IS NOT NULL),
t AS (
  SELECT *, sum(CASE WHEN body = 'code_agent.user_prompt' THEN 1 ELSE 0 END)
    OVER (PARTITION BY session_id ORDER BY event_ts, log_id, message ROWS UNBOUNDED PRECEDING) AS turn_no
  FROM ev)
SELECT session_id, CAST(turn_no AS BIGINT) AS turn_no,
  max(log_id) FILTER (body = 'code_agent.user_prompt') AS prompt_log_id,
  max(event_ts) FILTER (body = 'code_agent.user_prompt') AS prompt_ts,
  max(prompt_length) FILTER (body = 'code_agent.user_prompt') AS prompt_length,
  max(event_ts) AS end_ts,
  count(*) FILTER (body = 'code_agent.api_request') AS requests,
  count(*) FILTER (body = 'code_agent.api_error') AS errors,
  count(*) FILTER (body = 'code_agent.tool_result') AS tool_runs,
  CAST(coalesce(sum(cost_usd) FILTER (body = 'code_agent.api_request'), 0) AS DECIMAL(38,12)) AS cost_usd
FROM t GROUP BY session_id, turn_no
