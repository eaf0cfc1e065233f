SELECT a.id AS artist_id, b.id AS album_id, a.name AS artist_name, release_date,
       first_value(b.id) OVER career AS first_album_id, first_value(b.title) OVER career AS first_album_title
FROM artists a LEFT JOIN albums b ON b.artist_id = a.id
WINDOW career AS (PARTITION BY a.id ORDER BY release_date NULLS LAST, b.id)
