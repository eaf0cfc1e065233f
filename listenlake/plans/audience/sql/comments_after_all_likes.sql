SELECT c.id AS comment_id, c.user_id, c.created_at,
       (SELECT max(k.created_at) FROM track_likes k WHERE k.user_id = c.user_id) AS last_like_at
FROM track_comments c
WHERE NOT EXISTS (
    SELECT 1 FROM track_likes k WHERE k.user_id = c.user_id AND (c.created_at > k.created_at) IS NOT TRUE
)
