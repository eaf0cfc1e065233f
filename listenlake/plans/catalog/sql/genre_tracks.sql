SELECT t.id AS track_id, title, duration_seconds
FROM tracks t JOIN genres g ON g.id = t.genre_id
WHERE g.name = 'Rock'
