, r AS (SELECT log_id, min(model) AS model, min(event_ts) AS ts, min(cost_usd) AS cost
        FROM requests WHERE model IS NOT NULL AND event_ts IS NOT NULL GROUP BY log_id)
SELECT model, date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
  CAST(count(*) AS BIGINT) AS requests, CAST(coalesce(sum(cost), 0) AS DECIMAL(38,12)) AS cost_usd
FROM r GROUP BY model, date_trunc('hour', ts) ORDER BY model, window_start
