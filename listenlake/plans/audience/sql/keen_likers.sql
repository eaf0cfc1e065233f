SELECT u.id AS user_id, username, count(*) AS like_count
FROM users u JOIN track_likes k ON k.user_id = u.id
GROUP BY u.id, username
QUALIFY count(*) >= avg(count(*)) OVER ()
