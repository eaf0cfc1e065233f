WITH figures AS (
    SELECT a.id AS artist_id, a.name AS artist_name,
           (SELECT avg(duration_seconds) FROM tracks t WHERE t.artist_id = a.id) AS mean_seconds,
           (SELECT count(*) FROM albums b WHERE b.artist_id = a.id) AS album_count
    FROM artists a
), flagged AS (
    SELECT *, (mean_seconds > (SELECT avg(duration_seconds) FROM tracks)) IS TRUE AS long_tracks,
           (album_count > (SELECT avg(album_count) FROM figures WHERE album_count > 0)) IS TRUE AS many_albums
    FROM figures
)
SELECT * FROM flagged WHERE long_tracks OR many_albums
