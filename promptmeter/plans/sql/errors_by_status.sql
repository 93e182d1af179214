SELECT status_code, CAST(count(*) AS BIGINT) AS n FROM sel_errors GROUP BY status_code
ORDER BY n DESC, status_code NULLS FIRST
