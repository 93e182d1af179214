, per AS (
  SELECT user_id, list_sort(list(DISTINCT user_email) FILTER (WHERE user_email IS NOT NULL)) AS emails,
    arg_min_null(user_email, (event_ts IS NULL, event_ts, log_id)) AS kept_email
  FROM flat WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT * FROM per WHERE len(emails) >= 2
