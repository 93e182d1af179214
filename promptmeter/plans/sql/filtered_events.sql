SELECT * FROM events
WHERE event_date BETWEEN DATE '2026-02-10' AND DATE '2026-02-23'
  AND user_id IN (SELECT user_id FROM users WHERE user_practice IN ('Cloud Platform', 'Mobile Apps'))
