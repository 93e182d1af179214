SELECT email, full_name, practice, level, location, sha256(email) AS user_id FROM employees
