SELECT CASE grouping(g.name, a.name) WHEN 0 THEN 'artist' WHEN 1 THEN 'genre' ELSE 'total' END AS level,
       g.name AS genre_name, a.name AS artist_name, count(*) AS track_count,
       sum(duration_seconds)::BIGINT AS total_seconds
FROM tracks t JOIN genres g ON g.id = t.genre_id JOIN artists a ON a.id = t.artist_id
GROUP BY ROLLUP (g.name, a.name)
HAVING count(*) > 0
