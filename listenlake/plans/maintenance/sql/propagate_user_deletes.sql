WITH pointing AS (
    SELECT 'artists' AS table_name, id AS row_id, user_id AS former_user_id FROM artists
    UNION ALL SELECT 'listening_history', id, user_id FROM listening_history
    UNION ALL SELECT 'track_likes', id, user_id FROM track_likes
    UNION ALL SELECT 'track_comments', id, user_id FROM track_comments
)
SELECT * FROM pointing
WHERE former_user_id IN (
    SELECT id FROM users INTERSECT SELECT user_id FROM change_log c WHERE c.table_name = 'users' AND op = 'delete'
)
