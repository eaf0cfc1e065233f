SELECT k.id AS like_id, k.user_id, k.track_id, t.title, changed_at AS deleted_at
FROM track_likes k JOIN tracks t ON t.id = k.track_id JOIN change_log r ON r.track_id = t.id
WHERE table_name = 'tracks' AND op = 'delete' AND (SELECT count(*) FROM track_likes WHERE track_id = t.id) <= 10
QUALIFY row_number() OVER (PARTITION BY k.id ORDER BY seq) = 1
