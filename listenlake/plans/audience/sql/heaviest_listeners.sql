SELECT row_number() OVER (ORDER BY count(*) DESC, u.id) AS position, u.id AS user_id, username, count(*) AS listens
FROM users u JOIN listening_history l ON l.user_id = u.id
GROUP BY u.id, username
QUALIFY position <= 10
