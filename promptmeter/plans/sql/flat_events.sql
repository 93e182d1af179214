SELECT log_id, log_ts, body, event_name, event_ts, event_date, session_id, user_id, user_email,
       organization_id, terminal_type, user_account_uuid, scope_name, scope_version,
       CAST(json_extract(j, '$.attributes') AS MAP(VARCHAR, VARCHAR)) AS attributes,
       CAST(json_extract(j, '$.resource') AS MAP(VARCHAR, VARCHAR)) AS resource
FROM flat
