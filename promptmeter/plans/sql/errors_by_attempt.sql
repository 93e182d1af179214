SELECT attempt, CAST(count(*) AS BIGINT) AS n FROM sel_errors GROUP BY attempt ORDER BY attempt NULLS FIRST
