SELECT u.country, s.name AS subscription_name, count(DISTINCT u.id) AS users, count(*) AS total_listens,
       (20 * count(*) + count(DISTINCT u.id)) // (2 * count(DISTINCT u.id)) / 10 AS avg_listens_per_user,
       (2000 * count(*) FILTER (completed IS NOT FALSE) + count(*)) // (2 * count(*)) / 10 AS completion_pct
FROM listening_history l
JOIN users u ON u.id = l.user_id
JOIN tracks t ON t.id = l.track_id
JOIN genres g ON g.id = t.genre_id
LEFT JOIN subscriptions s ON s.id = u.subscription_id
WHERE listened_at IS NOT NULL
GROUP BY ALL
