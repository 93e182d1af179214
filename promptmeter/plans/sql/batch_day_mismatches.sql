, b AS (SELECT make_date(year, month, day) AS batch_day, unnest(logEvents) AS u FROM log_batches),
e AS (SELECT batch_day, u.id AS log_id, try(json(u.message)) AS j FROM b),
c AS (SELECT *, json_extract_string(j, '$.attributes."event.timestamp"') AS t FROM e
      WHERE coalesce(json_type(j) = 'OBJECT', false)),
d AS (SELECT log_id, batch_day, CAST(TRY_CAST(t AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS event_day FROM c
      WHERE t IS NOT NULL AND TRY_CAST(t AS TIMESTAMPTZ) IS NOT NULL)
SELECT log_id, batch_day, event_day, CAST(event_day - batch_day AS INTEGER) AS day_diff FROM d
WHERE event_day <> batch_day
