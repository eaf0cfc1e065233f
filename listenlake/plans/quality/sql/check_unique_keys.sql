WITH keys AS (
    SELECT 'users' AS table_name, id, email AS key FROM users
    UNION ALL SELECT 'track_likes', id, user_id || ' ' || track_id FROM track_likes
    UNION ALL SELECT 'listening_history', id, user_id || ' ' || track_id || ' ' || listened_at FROM listening_history
)
SELECT table_name, id AS row_id, min(id) OVER same_key AS first_id, count(*) OVER same_key AS copies
FROM keys
WHERE key IS NOT NULL
WINDOW same_key AS (PARTITION BY table_name, key)
QUALIFY copies > 1
