WITH heard AS (SELECT DISTINCT user_id, track_id FROM listening_history WHERE user_id IS NOT NULL),
     started AS (SELECT DISTINCT user_id, album_id FROM heard JOIN tracks t ON t.id = track_id)
SELECT s.user_id, s.album_id, count(h.track_id) AS heard_tracks, count(*) - count(h.track_id) AS unheard_tracks,
       min(t.id) FILTER (h.track_id IS NULL) AS next_track_id
FROM started s
JOIN tracks t ON t.album_id = s.album_id
LEFT JOIN heard h ON h.user_id = s.user_id AND h.track_id = t.id
GROUP BY s.user_id, s.album_id
HAVING unheard_tracks > 0
