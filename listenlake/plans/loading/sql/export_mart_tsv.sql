WITH exported AS (
    SELECT 'dim_track' AS table_name, t.id AS row_id,
           [t.id::TEXT, t.title, a.name, b.title, duration_seconds::TEXT, t.genre_id::TEXT, mood] AS fields
    FROM tracks t LEFT JOIN artists a ON a.id = t.artist_id LEFT JOIN albums b ON b.id = t.album_id
    UNION ALL
    SELECT 'fact_listening', l.id,
           [l.id::TEXT, strftime(listened_at, '%Y%m%d'), user_id::TEXT, track_id::TEXT, genre_id::TEXT,
            strftime(listened_at, '%Y-%m-%d %H:%M:%S'), device, platform, coalesce(quality, 'normal'),
            if(completed IS FALSE, '0', '1'), '1', if(completed IS FALSE, '0', '1')]
    FROM listening_history l JOIN tracks t ON t.id = l.track_id
    WHERE listened_at IS NOT NULL
)
SELECT table_name, row_id,
       array_to_string(
           [coalesce(f.replace('\', '\\').replace(chr(9), '\t').replace(chr(10), '\n').replace(chr(13), '\r'), '\N')
            FOR f IN fields],
           chr(9)) AS line
FROM exported
