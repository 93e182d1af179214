SELECT DISTINCT model FROM requests ORDER BY model NULLS FIRST
