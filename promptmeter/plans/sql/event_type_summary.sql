SELECT body, CAST(count(*) AS BIGINT) AS n, CAST(sum(coalesce(cost_usd, 0)) AS DECIMAL(38,12)) AS cost_usd
FROM typed GROUP BY body ORDER BY n DESC, body
