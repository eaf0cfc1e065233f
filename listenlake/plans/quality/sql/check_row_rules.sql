SELECT 'users' AS table_name, id AS row_id, 'email_without_at' AS rule FROM users WHERE NOT contains(email, '@')
UNION ALL SELECT 'users', id, 'username_too_long' FROM users WHERE length(username) > 50
UNION ALL SELECT 'tracks', id, 'title_too_long' FROM tracks WHERE length(title) > 100
UNION ALL SELECT 'tracks', id, 'duration_missing' FROM tracks WHERE duration_seconds IS NULL
UNION ALL SELECT 'tracks', id, 'duration_negative' FROM tracks WHERE duration_seconds < 0
UNION ALL SELECT 'listening_history', id, 'completed_missing' FROM listening_history WHERE completed IS NULL
UNION ALL SELECT 'listening_history', id, 'quality_missing' FROM listening_history WHERE quality IS NULL
UNION ALL SELECT 'track_comments', id, 'rating_out_of_range' FROM track_comments WHERE rating < 1 OR rating > 5
