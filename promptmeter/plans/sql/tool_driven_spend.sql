, ev AS (
  SELECT DISTINCT log_id, message, session_id, event_ts, body, tool_name, cost_usd
  FROM typed WHERE session_id IS NOT NULL AND event_ts IS NOT NULL
    AND (body IN ('code_agent.user_prompt', 'code_agent.api_request') OR body = 'code_agent.tool_result' AND tool_name IS NOT NULL)),
s AS (
  SELECT *, coalesce(sum(CASE WHEN body <> 'code_agent.tool_result' THEN 1 ELSE 0 END)
    OVER (PARTITION BY session_id ORDER BY event_ts, log_id, message ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stretch
  FROM ev),
parts AS (
  SELECT q.log_id, q.message, r.tool_name, coalesce(q.cost_usd, 0)::DOUBLE / greatest(count(r.log_id) OVER (PARTITION BY q.session_id, q.stretch), 1) AS part
  FROM s q LEFT JOIN s r ON r.session_id = q.session_id AND r.stretch = q.stretch AND r.body = 'code_agent.tool_result'
  WHERE q.body = 'code_agent.api_request')
SELECT tool_name, CAST(count(DISTINCT (log_id, message)) AS BIGINT) AS requests, sum(part) AS cost_usd FROM parts GROUP BY tool_name
