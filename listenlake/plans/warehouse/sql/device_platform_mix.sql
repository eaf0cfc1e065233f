SELECT coalesce(l.device, 'unknown') AS device, coalesce(l.platform, 'unknown') AS platform, count(*) AS listens
FROM listening_history l
JOIN users u ON u.id = l.user_id
JOIN tracks t ON t.id = l.track_id
JOIN genres g ON g.id = t.genre_id
WHERE listened_at IS NOT NULL
GROUP BY l.device, l.platform
