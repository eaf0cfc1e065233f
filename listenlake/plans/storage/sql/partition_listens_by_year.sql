SELECT id, year(listened_at) AS partition_year, user_id, track_id, listened_at, device, platform,
       coalesce(completed, true) AS completed, coalesce(quality, 'normal') AS quality
FROM listening_history
WHERE year(listened_at) BETWEEN 2023 AND 2025 AND user_id IS NOT NULL AND track_id IS NOT NULL
