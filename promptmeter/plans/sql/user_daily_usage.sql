SELECT user_id, event_date AS day,
  CAST(count(*) FILTER (WHERE body = 'code_agent.user_prompt') AS BIGINT) AS prompts,
  CAST(count(*) FILTER (WHERE body = 'code_agent.api_request') AS BIGINT) AS requests,
  CAST(count(*) FILTER (WHERE body = 'code_agent.tool_result') AS BIGINT) AS tool_results,
  CAST(coalesce(sum(input_tokens) FILTER (WHERE body = 'code_agent.api_request'), 0) AS BIGINT) AS input_tokens,
  CAST(coalesce(sum(output_tokens) FILTER (WHERE body = 'code_agent.api_request'), 0) AS BIGINT) AS output_tokens,
  CAST(coalesce(sum(cost_usd) FILTER (WHERE body = 'code_agent.api_request'), 0) AS DECIMAL(38,12)) AS cost_usd
FROM typed WHERE user_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY user_id, event_date
