SELECT k.id AS like_id, user_id, username, track_id, title, created_at
FROM track_likes k JOIN users u ON u.id = user_id JOIN tracks t ON t.id = track_id
