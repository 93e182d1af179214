-- Unnested log events: every delivered copy.
log_events AS (
  SELECT e.id AS log_id, epoch_ms(e."timestamp") AS log_ts, e.message AS message
  FROM (SELECT unnest(logEvents) AS e FROM log_batches)
),
parsed AS (
  SELECT log_id, log_ts, message, try(json(message)) AS j FROM log_events
),
checked AS (
  SELECT *,
    coalesce(json_type(j) = 'OBJECT', false) AS is_object,
    json_extract_string(j, '$.attributes."event.timestamp"') AS ts_text
  FROM parsed
),
classified AS (
  SELECT *,
    CASE WHEN NOT is_object THEN 'malformed_message'
         WHEN ts_text IS NOT NULL AND TRY_CAST(ts_text AS TIMESTAMPTZ) IS NULL THEN 'bad_timestamp'
    END AS reason
  FROM checked
),
-- Well-formed events with the shared attributes as text.
flat AS (
  SELECT log_id, log_ts, message, j,
    json_extract_string(j, '$.body') AS body,
    json_extract_string(j, '$.attributes."event.name"') AS event_name,
    date_trunc('millisecond', TRY_CAST(ts_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS event_ts,
    CAST(date_trunc('millisecond', TRY_CAST(ts_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS DATE) AS event_date,
    json_extract_string(j, '$.attributes."session.id"') AS session_id,
    json_extract_string(j, '$.attributes."user.id"') AS user_id,
    json_extract_string(j, '$.attributes."user.email"') AS user_email,
    json_extract_string(j, '$.attributes."organization.id"') AS organization_id,
    json_extract_string(j, '$.attributes."terminal.type"') AS terminal_type,
    json_extract_string(j, '$.attributes."user.account_uuid"') AS user_account_uuid,
    json_extract_string(j, '$.scope.name') AS scope_name,
    json_extract_string(j, '$.scope.version') AS scope_version
  FROM classified WHERE reason IS NULL
),
-- Attribute text read as counts: integers directly, decimals truncated, junk NULL.
kinds AS (
  SELECT f.*,
    json_extract_string(j, '$.attributes.model') AS model,
    json_extract_string(j, '$.attributes.cost_usd') AS cost_text,
    json_extract_string(j, '$.attributes.tool_name') AS tool_name,
    json_extract_string(j, '$.attributes.decision') AS decision,
    json_extract_string(j, '$.attributes.source') AS source,
    json_extract_string(j, '$.attributes.success') AS success,
    json_extract_string(j, '$.attributes.error') AS error,
    json_extract_string(j, '$.attributes.status_code') AS status_code,
    json_extract_string(j, '$.attributes.decision_source') AS decision_source,
    json_extract_string(j, '$.attributes.decision_type') AS decision_type,
    list_transform(
      ['input_tokens', 'output_tokens', 'cache_read_tokens', 'cache_creation_tokens', 'duration_ms',
       'prompt_length', 'attempt', 'tool_result_size_bytes'],
      lambda k: CASE
        WHEN regexp_full_match(trim(json_extract_string(j, '$.attributes.' || k)), '[+-]?[0-9]+')
          THEN TRY_CAST(trim(json_extract_string(j, '$.attributes.' || k)) AS BIGINT)
        ELSE TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(j, '$.attributes.' || k)) AS DECIMAL(38,6))) AS BIGINT)
      END) AS counts
  FROM flat f
),
typed AS (
  SELECT *,
    counts[1] AS input_tokens, counts[2] AS output_tokens, counts[3] AS cache_read_tokens,
    counts[4] AS cache_creation_tokens, counts[5] AS duration_ms, counts[6] AS prompt_length,
    CAST(counts[7] AS INTEGER) AS attempt, counts[8] AS tool_result_size_bytes,
    TRY_CAST(cost_text AS DECIMAL(28,12)) AS cost_usd
  FROM kinds
),
events AS (
  SELECT DISTINCT log_id, session_id, user_id, event_ts, event_name, scope_version, event_date FROM flat
),
requests AS (SELECT * FROM typed WHERE body = 'code_agent.api_request'),
errors AS (SELECT * FROM typed WHERE body = 'code_agent.api_error'),
decisions AS (SELECT * FROM typed WHERE body = 'code_agent.tool_decision'),
results AS (SELECT * FROM typed WHERE body = 'code_agent.tool_result'),
prompts AS (SELECT * FROM typed WHERE body = 'code_agent.user_prompt'),
first_emails AS (
  SELECT user_id, arg_min_null(user_email, (event_ts IS NULL, event_ts, log_id)) AS user_email
  FROM flat WHERE user_id IS NOT NULL GROUP BY user_id
),
users AS (
  SELECT u.user_id, u.user_email, e.full_name AS user_full_name, e.practice AS user_practice,
         e.level AS user_level, e.location AS user_location
  FROM first_emails u LEFT JOIN employees e ON u.user_email = e.email
),
sel_requests AS (SELECT * FROM requests WHERE model IS NOT NULL),
sel_models AS (SELECT DISTINCT model FROM sel_requests),
sel_errors AS (SELECT * FROM errors WHERE model IN (SELECT model FROM sel_models)),
day_events AS (SELECT * FROM events WHERE event_date IS NOT NULL)
