, relayed AS (
  SELECT e.id AS log_id, e.message, arrivedAt, try(json(e.message)) AS j
  FROM (SELECT unnest(logEvents) AS e, arrivedAt FROM relay_batches)),
timed AS (
  SELECT log_id, message, arrivedAt, TRY_CAST(json_extract_string(j, '$.attributes."event.timestamp"') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS ts
  FROM relayed WHERE json_type(j) = 'OBJECT'),
arrived AS (SELECT CAST(ts AS DATE) AS day, CAST(epoch_ms(min(arrivedAt)) AS DATE) AS arrival_day FROM timed WHERE ts IS NOT NULL GROUP BY log_id, message, ts),
n AS (SELECT day, arrival_day, count(*) AS n FROM arrived GROUP BY day, arrival_day),
k AS (SELECT *, sum(n) OVER (PARTITION BY day ORDER BY arrival_day) AS known, sum(n) OVER (PARTITION BY day) AS total FROM n)
SELECT day, arrival_day, CAST(n AS BIGINT) AS new_events, CAST(known AS BIGINT) AS known_events,
  CAST(round(CAST(100.0 * known / total AS DECIMAL(38,10)), 2) AS DOUBLE) AS known_pct FROM k
