, c AS (SELECT log_id, min(body) AS body, min(event_ts) AS ts FROM typed
        WHERE body IN ('code_agent.api_request', 'code_agent.api_error') AND event_ts IS NOT NULL GROUP BY log_id),
w AS (SELECT time_bucket(INTERVAL 10 MINUTE, ts) AS window_start,
        count(*) FILTER (WHERE body = 'code_agent.api_request') AS requests,
        count(*) FILTER (WHERE body = 'code_agent.api_error') AS errors
      FROM c GROUP BY 1)
SELECT window_start, CAST(requests AS BIGINT) AS requests, CAST(errors AS BIGINT) AS errors,
  CAST(round(CAST(100.0 * errors / greatest(requests, 1) AS DECIMAL(38,10)), 2) AS DOUBLE) AS error_rate_pct
FROM w ORDER BY window_start
