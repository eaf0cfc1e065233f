SELECT 'year_2024' AS lookup, id AS row_id, track_id FROM listening_history WHERE year(listened_at) = 2024
UNION ALL
SELECT 'genre_rock', id, id FROM tracks WHERE genre_id IN (SELECT id FROM genres WHERE name = 'Rock')
UNION ALL
SELECT 'user_7', id, track_id FROM track_likes WHERE user_id = 7
