, pe AS (
  SELECT session_id, log_id, min(user_id) AS u, min(event_ts) AS t0, max(event_ts) AS t1,
    max(CAST(body = 'code_agent.user_prompt' AS INTEGER)) AS p, max(CAST(body = 'code_agent.api_request' AS INTEGER)) AS r,
    max(CAST(body = 'code_agent.api_error' AS INTEGER)) AS e, max(CAST(body = 'code_agent.tool_result' AS INTEGER)) AS t,
    max(CASE WHEN body = 'code_agent.api_request' THEN cost_usd END) AS c
  FROM typed WHERE session_id IS NOT NULL GROUP BY session_id, log_id),
v AS (SELECT session_id, count(DISTINCT scope_version) AS versions FROM flat WHERE session_id IS NOT NULL GROUP BY session_id)
SELECT pe.session_id, min(u) AS user_id, min(t0) AS start_ts, max(t1) AS end_ts, CAST(count(*) AS BIGINT) AS events,
  CAST(sum(p) AS BIGINT) AS prompts, CAST(sum(r) AS BIGINT) AS requests, CAST(sum(e) AS BIGINT) AS errors,
  CAST(sum(t) AS BIGINT) AS tool_results, CAST(coalesce(sum(c), 0) AS DECIMAL(38,12)) AS cost_usd,
  CAST(max(v.versions) AS BIGINT) AS versions
FROM pe JOIN v USING (session_id) GROUP BY pe.session_id
