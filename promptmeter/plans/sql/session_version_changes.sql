, per AS (
  SELECT session_id, list_sort(list(DISTINCT scope_version) FILTER (WHERE scope_version IS NOT NULL)) AS versions,
    arg_min_null(scope_version, (event_ts IS NULL, event_ts, log_id)) AS first_version
  FROM flat WHERE session_id IS NOT NULL GROUP BY session_id)
SELECT * FROM per WHERE len(versions) >= 2
