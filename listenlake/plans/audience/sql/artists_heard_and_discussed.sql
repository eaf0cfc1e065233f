WITH pairs AS (
    SELECT user_id, artist_id FROM listening_history JOIN tracks t ON t.id = track_id
    INTERSECT
    SELECT user_id, artist_id FROM track_comments JOIN tracks t ON t.id = track_id
)
SELECT p.user_id, p.artist_id, username, a.name AS artist_name
FROM pairs p JOIN users u ON u.id = p.user_id JOIN artists a ON a.id = p.artist_id
