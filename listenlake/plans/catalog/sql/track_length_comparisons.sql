WITH lengths AS (SELECT g.name, duration_seconds AS seconds FROM tracks t JOIN genres g ON g.id = t.genre_id)
SELECT id AS track_id,
       CASE WHEN duration_seconds < 180 THEN 'short' WHEN duration_seconds <= 300 THEN 'medium' ELSE 'long' END
           AS length_category,
       (duration_seconds > avg(duration_seconds) OVER ()) IS TRUE AS above_mean,
       (duration_seconds > (SELECT max(seconds) FROM lengths WHERE name = 'Rock')) IS TRUE AS above_rock_max,
       (duration_seconds > ANY (SELECT seconds FROM lengths WHERE name = 'Pop')) IS TRUE AS longer_than_any_pop,
       (duration_seconds > ALL (SELECT seconds FROM lengths WHERE name = 'Pop')) IS TRUE AS longer_than_all_pop
FROM tracks
