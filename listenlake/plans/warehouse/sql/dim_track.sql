SELECT t.id AS track_id, t.title,
       (SELECT name FROM artists WHERE id = t.artist_id) AS artist_name,
       (SELECT albums.title FROM albums WHERE id = t.album_id) AS album_title,
       t.duration_seconds, t.genre_id, t.mood
FROM tracks t
