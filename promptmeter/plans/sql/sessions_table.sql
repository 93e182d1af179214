SELECT DISTINCT session_id, terminal_type, user_id, organization_id, scope_version,
  json_extract_string(j, '$.resource."user.serial"') AS resource_user_serial
FROM flat
