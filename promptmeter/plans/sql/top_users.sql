SELECT u.user_email AS "user", u.user_practice AS practice, u.user_level AS level, u.user_location AS location,
  CAST(count(*) AS BIGINT) AS events
FROM day_events e JOIN users u ON e.user_id = u.user_id
WHERE u.user_practice IS NOT NULL
GROUP BY ALL ORDER BY events DESC, "user" NULLS FIRST, practice NULLS FIRST, level NULLS FIRST, location NULLS FIRST
LIMIT 20
