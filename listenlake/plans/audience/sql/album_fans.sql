SELECT album_id, user_id, username, count(DISTINCT track_id) AS liked_tracks
FROM track_likes JOIN tracks t ON t.id = track_id JOIN users u ON u.id = user_id
WHERE album_id IS NOT NULL
GROUP BY ALL
