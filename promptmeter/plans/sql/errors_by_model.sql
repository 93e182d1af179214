SELECT model, CAST(count(*) AS BIGINT) AS errors FROM sel_errors GROUP BY model ORDER BY errors DESC, model
