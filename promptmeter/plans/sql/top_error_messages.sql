SELECT error AS error_msg, CAST(count(*) AS BIGINT) AS n FROM sel_errors GROUP BY error
ORDER BY n DESC, error_msg NULLS FIRST LIMIT 15
