WITH on_albums AS (
    SELECT a.name AS artist, b.title AS album
    FROM tracks t JOIN artists a ON a.id = t.artist_id JOIN albums b ON b.id = t.album_id
), in_genres AS (
    SELECT g.name AS genre, a.name AS artist
    FROM tracks t JOIN artists a ON a.id = t.artist_id JOIN genres g ON g.id = t.genre_id
)
SELECT 'artist_album' AS report, 'artist' AS grouped_by, artist AS name, count(*) AS track_count
FROM on_albums GROUP BY artist
UNION ALL SELECT 'artist_album', 'album', album, count(*) FROM on_albums GROUP BY album
UNION ALL SELECT 'genre_artist', 'genre', genre, count(*) FROM in_genres GROUP BY genre
UNION ALL SELECT 'genre_artist', 'artist', artist, count(*) FROM in_genres GROUP BY artist
