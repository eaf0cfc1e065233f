SELECT g.name AS genre_name, count(*) AS track_count, avg(duration_seconds) AS mean_seconds,
       count(*) > avg(count(*)) OVER () AS above_mean_size
FROM tracks t JOIN genres g ON g.id = t.genre_id
GROUP BY g.name
QUALIFY mean_seconds > 200
