SELECT DISTINCT user_practice FROM users ORDER BY user_practice NULLS FIRST
