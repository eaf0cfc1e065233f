SELECT id AS user_id, username
FROM users
WHERE id IN (SELECT l.user_id FROM listening_history l EXCEPT SELECT k.user_id FROM track_likes k)
