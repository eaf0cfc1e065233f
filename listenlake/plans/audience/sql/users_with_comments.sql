SELECT u.id AS user_id, c.id AS comment_id, username, content
FROM users u LEFT JOIN track_comments c ON c.user_id = u.id
