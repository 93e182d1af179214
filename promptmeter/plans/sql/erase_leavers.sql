, feeds AS MATERIALIZED (
  SELECT row_number() OVER () AS n, * FROM (
    SELECT 'log_batches' AS feed, *, CAST(NULL AS BIGINT) AS arrivedAt FROM log_batches
    UNION ALL BY NAME SELECT 'relay_batches' AS feed, * FROM relay_batches)),
said AS MATERIALIZED (
  SELECT n, logStream, i, logEvents[i] AS e, try(json(logEvents[i].message)) AS j
  FROM (SELECT n, logStream, logEvents, unnest(range(1, len(logEvents) + 1)) AS i FROM feeds)),
senders AS MATERIALIZED (
  SELECT n, logStream, i, e, coalesce(json_type(j) = 'OBJECT', false) AS readable,
    json_extract_string(j, '$.attributes."user.id"') AS user_id, lower(trim(json_extract_string(j, '$.attributes."user.email"'))) AS email
  FROM said),
staff AS (SELECT DISTINCT lower(trim(email)) AS email FROM employees),
leavers AS MATERIALIZED (
  SELECT s.user_id FROM senders s LEFT JOIN staff USING (email)
  WHERE readable AND s.user_id IS NOT NULL AND s.email <> '' GROUP BY s.user_id HAVING count(staff.email) = 0),
streams AS (SELECT DISTINCT logStream FROM senders WHERE readable AND user_id IN (SELECT user_id FROM leavers)),
remaining AS (
  SELECT n, list(e ORDER BY i) AS logEvents FROM senders
  WHERE CASE WHEN readable THEN user_id IS NULL OR user_id NOT IN (SELECT user_id FROM leavers)
             ELSE logStream NOT IN (SELECT logStream FROM streams) END
  GROUP BY n)
SELECT feed, messageType, owner, logGroup, logStream, subscriptionFilters, coalesce(r.logEvents, f.logEvents) AS logEvents,
  year, month, day, arrivedAt
FROM feeds f LEFT JOIN remaining r USING (n)
WHERE len(f.logEvents) = 0 OR r.n IS NOT NULL
