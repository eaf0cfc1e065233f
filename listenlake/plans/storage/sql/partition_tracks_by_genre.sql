SELECT t.id,
       CASE WHEN g.name IN ('Rock', 'rock', 'Pop', 'pop', 'Hip-Hop', 'hip-hop', 'Jazz', 'jazz')
            THEN replace(lower(g.name), '-', '') ELSE 'other' END AS partition_name,
       coalesce(g.name, 'Other') AS genre_name, title, duration_seconds, artist_id, album_id, play_count, mood
FROM tracks t LEFT JOIN genres g ON g.id = t.genre_id
