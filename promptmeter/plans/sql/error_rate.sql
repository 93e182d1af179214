, t AS (SELECT (SELECT count(*) FROM sel_errors) AS e, (SELECT count(*) FROM sel_requests) AS r)
SELECT CAST(e AS BIGINT) AS errors, CAST(r AS BIGINT) AS requests,
  CAST(round(CAST(100.0 * e / greatest(r, 1) AS DECIMAL(38,10)), 2) AS DOUBLE) AS error_rate
FROM t
