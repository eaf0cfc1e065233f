SELECT g.name AS genre_name, count(*) AS listens, count(DISTINCT u.id) AS unique_listeners
FROM listening_history l
JOIN users u ON u.id = l.user_id
JOIN tracks t ON t.id = l.track_id
JOIN genres g ON g.id = t.genre_id
WHERE listened_at IS NOT NULL
GROUP BY ALL
