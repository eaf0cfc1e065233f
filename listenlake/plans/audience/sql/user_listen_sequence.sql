SELECT id AS listening_id, user_id, listened_at,
       row_number() OVER (PARTITION BY user_id ORDER BY listened_at NULLS LAST, id) AS listen_number,
       max(listened_at) OVER (PARTITION BY user_id) AS last_listened_at
FROM listening_history
WHERE user_id IS NOT NULL
