SELECT a.id AS album_id, a.title, a.release_date,
       (a.release_date > ALL (SELECT release_date FROM albums WHERE artist_id = 2)) IS TRUE AS after_all_by_artist,
       (a.release_date < ANY (
           SELECT release_date FROM albums WHERE genre_id IN (SELECT id FROM genres WHERE name = 'Rock')
       )) IS TRUE AS before_any_of_genre,
       EXISTS (SELECT 1 FROM albums b WHERE b.id = 2 AND b.artist_id = a.artist_id AND b.genre_id = a.genre_id)
           AS like_anchor
FROM albums a
