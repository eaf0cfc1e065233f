SELECT b.id AS album_id, t.id AS track_id, b.title AS album_title, t.title,
       CASE WHEN b.id IS NOT NULL THEN count(t.id) OVER (PARTITION BY b.id) END AS album_size
FROM albums b FULL JOIN tracks t ON t.album_id = b.id
