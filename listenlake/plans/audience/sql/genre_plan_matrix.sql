WITH cells AS (
    SELECT id AS genre_id, name AS genre_name, unnest((SELECT list(id) FROM subscriptions)) AS subscription_id
    FROM genres
), plays AS (
    SELECT l.id, genre_id, subscription_id
    FROM listening_history l JOIN tracks t ON t.id = l.track_id JOIN users u ON u.id = l.user_id
)
SELECT genre_id, subscription_id, genre_name, s.name AS subscription_name, count(plays.id) AS listens
FROM cells JOIN subscriptions s ON s.id = subscription_id LEFT JOIN plays USING (genre_id, subscription_id)
GROUP BY ALL
