SELECT l.id AS listening_id, l.user_id, l.track_id, username, title,
       EXISTS (SELECT 1 FROM track_likes k WHERE k.user_id = l.user_id AND k.track_id = l.track_id) AS liked
FROM listening_history l LEFT JOIN users u ON u.id = l.user_id LEFT JOIN tracks t ON t.id = l.track_id
