WITH counted AS (
    SELECT t.id AS track_id, title,
           (SELECT count(*) FROM track_likes k WHERE k.track_id = t.id) AS like_count,
           (SELECT count(*) FROM listening_history l WHERE l.track_id = t.id) AS listen_count
    FROM tracks t
)
SELECT *, row_number() OVER (ORDER BY listen_count DESC, like_count DESC, track_id) AS position
FROM counted
WHERE like_count > 0 AND listen_count > 0
