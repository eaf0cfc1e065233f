SELECT CASE grouping(a.name, b.title) WHEN 0 THEN 'album' WHEN 1 THEN 'artist' ELSE 'total' END AS level,
       a.name AS artist_name, b.title AS album_title, count(*) AS track_count,
       sum(duration_seconds)::BIGINT AS total_seconds
FROM tracks t JOIN artists a ON a.id = t.artist_id JOIN albums b ON b.id = t.album_id
GROUP BY ROLLUP (a.name, b.title)
HAVING count(*) > 0
