, ev AS (
  SELECT DISTINCT log_id, message, session_id, event_ts, body = 'code_agent.tool_result' AS is_result, tool_name
  FROM typed WHERE session_id IS NOT NULL AND event_ts IS NOT NULL
    AND (body = 'code_agent.user_prompt' OR body = 'code_agent.tool_result' AND tool_name IS NOT NULL)),
n AS (
  SELECT *, lag(is_result) OVER w AS after_result, lag(tool_name) OVER w AS before_tool, lead(is_result) OVER w AS goes_on
  FROM ev WINDOW w AS (PARTITION BY session_id ORDER BY event_ts, log_id, message)),
p AS (
  SELECT CASE WHEN after_result THEN before_tool END AS from_tool, tool_name AS to_tool FROM n WHERE is_result
  UNION ALL SELECT tool_name, NULL FROM n WHERE is_result AND NOT coalesce(goes_on, false)),
c AS (SELECT from_tool, to_tool, count(*) AS n FROM p GROUP BY from_tool, to_tool)
SELECT from_tool, to_tool, CAST(n AS BIGINT) AS n,
  CAST(round(CAST(100.0 * n / sum(n) OVER (PARTITION BY from_tool) AS DECIMAL(38,10)), 2) AS DOUBLE) AS share_pct
FROM c
