SELECT a.id AS artist_id, a.name AS artist_name,
       (SELECT count(*) FROM tracks t WHERE t.artist_id = a.id) AS track_count,
       (SELECT count(*) FROM albums b WHERE b.artist_id = a.id) AS album_count,
       (SELECT min(duration_seconds) FROM tracks t WHERE t.artist_id = a.id) AS shortest_seconds,
       EXISTS (
           SELECT 1 FROM albums b
           WHERE b.artist_id = a.id AND (SELECT count(*) FROM tracks t WHERE t.album_id = b.id) > 5
       ) AS has_big_album
FROM artists a
