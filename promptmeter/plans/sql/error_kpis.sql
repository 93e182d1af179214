SELECT CAST(count(*) AS BIGINT) AS total_errors, CAST(count(DISTINCT model) AS BIGINT) AS affected_models,
  CAST(round(CAST(100.0 * count(*) / greatest((SELECT count(*) FROM sel_requests), 1) AS DECIMAL(38,10)), 2) AS DOUBLE) AS error_rate
FROM sel_errors
