SELECT l.id AS listening_id, strftime(listened_at, '%Y%m')::INT AS month_key,
       strftime(listened_at, '%Y%m%d')::INT AS date_key, user_id, track_id, genre_id, listened_at, device, platform,
       coalesce(quality, 'normal') AS quality, l.completed IS NOT FALSE AS completed, 1 AS listen_count,
       (l.completed IS NOT FALSE)::INT AS completed_count
FROM listening_history l JOIN tracks t ON t.id = l.track_id
WHERE listened_at IS NOT NULL
