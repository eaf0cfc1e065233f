SELECT t.id AS track_id, t.title, artist_id, genre_id
FROM tracks t JOIN tracks anchor USING (artist_id, genre_id)
WHERE anchor.id = 1 AND t.id <> 1
