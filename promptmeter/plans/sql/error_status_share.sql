, s AS (SELECT status_code, count(*) AS n FROM sel_errors GROUP BY status_code)
SELECT status_code,
  CASE status_code WHEN 'undefined' THEN 'Network / timeout' WHEN '429' THEN 'Rate limit exceeded'
    WHEN '400' THEN 'Bad request' WHEN '500' THEN 'Server error' WHEN '401' THEN 'Auth failure' END AS meaning,
  CAST(n AS BIGINT) AS n,
  CAST(round(CAST(100.0 * n / sum(n) OVER () AS DECIMAL(38,10)), 2) AS DOUBLE) AS share_pct
FROM s ORDER BY n DESC, status_code NULLS FIRST
