, relayed AS (
  SELECT e.id AS log_id, e.message, arrivedAt, try(json(e.message)) AS j
  FROM (SELECT unnest(logEvents) AS e, arrivedAt FROM relay_batches)),
called AS (
  SELECT log_id, message, arrivedAt, json_extract_string(j, '$.attributes."user.id"') AS user_id,
    CAST(TRY_CAST(json_extract_string(j, '$.attributes."event.timestamp"') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS day,
    TRY_CAST(json_extract_string(j, '$.attributes.cost_usd') AS DECIMAL(28,12)) AS cost
  FROM relayed WHERE json_type(j) = 'OBJECT' AND json_extract_string(j, '$.body') = 'code_agent.api_request'),
once AS (
  SELECT user_id, day, min(arrivedAt) AS arrived, coalesce(any_value(cost), 0) AS cost
  FROM called WHERE user_id IS NOT NULL AND day IS NOT NULL GROUP BY log_id, message, user_id, day),
known AS (
  SELECT user_id, day, arrived, sum(cost) OVER (PARTITION BY user_id, day ORDER BY arrived) AS known,
    sum(cost) OVER (PARTITION BY user_id, day) AS final
  FROM once)
SELECT user_id, day, epoch_ms(min(arrived)) AS alert_ts, CAST(arg_min(known, arrived) AS DECIMAL(38,12)) AS alert_cost_usd,
  CAST(any_value(final) AS DECIMAL(38,12)) AS final_cost_usd
FROM known WHERE known > 0.50 GROUP BY user_id, day
