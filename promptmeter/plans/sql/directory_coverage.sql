SELECT 'missing_from_directory' AS status, user_id, user_email AS email FROM first_emails
WHERE user_email IS NULL OR user_email NOT IN (SELECT email FROM employees WHERE email IS NOT NULL)
UNION ALL
SELECT DISTINCT 'no_telemetry', CAST(NULL AS VARCHAR), email FROM employees
WHERE email IS NOT NULL AND email NOT IN (SELECT user_email FROM first_emails WHERE user_email IS NOT NULL)
