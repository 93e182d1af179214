, c AS (
  SELECT event_date AS day, model, user_id, 1 AS r, 0 AS e, cost_usd FROM requests
  UNION ALL SELECT event_date, model, user_id, 0, 1, NULL FROM errors),
practices AS (SELECT DISTINCT user_id, user_practice AS practice FROM users),
cells AS (
  SELECT day, model, NULL AS practice, grouping(day) = 1 AS all_days, grouping(model) = 1 AS all_models, true AS all_practices,
    sum(r) AS r, sum(e) AS e, count(DISTINCT user_id) AS u, sum(cost_usd) AS cost
  FROM c GROUP BY CUBE (day, model)
  UNION ALL
  SELECT day, model, practice, grouping(day) = 1, grouping(model) = 1, false, sum(r), sum(e), count(DISTINCT c.user_id), sum(cost_usd)
  FROM c LEFT JOIN practices p ON p.user_id = c.user_id
  GROUP BY GROUPING SETS ((practice), (practice, day), (practice, model), (practice, day, model)))
SELECT day, model, practice, all_days, all_models, all_practices, CAST(r AS BIGINT) AS requests, CAST(e AS BIGINT) AS errors,
  CAST(u AS BIGINT) AS users, CAST(coalesce(cost, 0) AS DECIMAL(38,12)) AS cost_usd
FROM cells WHERE r + e > 0
