SELECT DISTINCT session_id, user_id,
  json_extract_string(j, '$.resource."host.arch"') AS resource_host_arch,
  json_extract_string(j, '$.resource."host.name"') AS resource_host_name,
  json_extract_string(j, '$.resource."os.type"') AS resource_os_type,
  json_extract_string(j, '$.resource."os.version"') AS resource_os_version,
  json_extract_string(j, '$.resource."service.name"') AS resource_service_name,
  json_extract_string(j, '$.resource."service.version"') AS resource_service_version,
  json_extract_string(j, '$.resource."user.email"') AS resource_user_email,
  json_extract_string(j, '$.resource."user.practice"') AS resource_user_practice,
  json_extract_string(j, '$.resource."user.profile"') AS resource_user_profile,
  json_extract_string(j, '$.resource."user.serial"') AS resource_user_serial,
  json_extract_string(j, '$.resource."host.id"') AS resource_host_id
FROM flat
