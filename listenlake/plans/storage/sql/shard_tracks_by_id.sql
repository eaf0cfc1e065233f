SELECT t.id, CASE WHEN t.id <= max(t.id) OVER () // 2 THEN 1 ELSE 2 END AS shard, title, duration_seconds,
       artist_id, album_id, g.name AS genre, play_count, mood
FROM tracks t LEFT JOIN genres g ON g.id = t.genre_id
WHERE t.id >= 1
