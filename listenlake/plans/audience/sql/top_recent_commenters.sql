SELECT row_number() OVER (ORDER BY count(*) DESC, u.id) AS position, u.id AS user_id, username,
       count(*) AS comment_count
FROM users u JOIN track_comments c ON c.user_id = u.id
WHERE created_at >= TIMESTAMP '2026-01-01' AND created_at < TIMESTAMP '2026-02-01'
GROUP BY u.id, username
QUALIFY position <= 10
