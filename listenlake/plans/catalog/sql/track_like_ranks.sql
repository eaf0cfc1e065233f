SELECT t.id AS track_id, title, count(k.id) AS like_count, rank() OVER (ORDER BY count(k.id) DESC) AS like_rank
FROM tracks t LEFT JOIN track_likes k ON k.track_id = t.id
GROUP BY t.id, title
