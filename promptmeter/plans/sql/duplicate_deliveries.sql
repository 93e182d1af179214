, b AS (SELECT row_number() OVER () AS bid, logEvents FROM log_batches),
e AS (SELECT bid, u.id AS log_id, u.message AS message FROM (SELECT bid, unnest(logEvents) AS u FROM b))
SELECT log_id, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT message) AS BIGINT) AS distinct_messages,
  CAST(count(DISTINCT bid) AS BIGINT) AS batches
FROM e GROUP BY log_id HAVING count(*) > 1
