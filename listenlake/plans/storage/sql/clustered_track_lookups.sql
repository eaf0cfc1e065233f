WITH matches AS (
    SELECT 'most_played' AS lookup, * FROM tracks WHERE play_count > 9000000
    UNION ALL SELECT 'short', * FROM tracks WHERE duration_seconds < 120
    UNION ALL SELECT 'title_60', * FROM tracks WHERE title LIKE '%60'
    UNION ALL SELECT 'artist_1', * FROM tracks WHERE artist_id = 1
)
SELECT lookup, id AS track_id, title, duration_seconds, play_count FROM matches
