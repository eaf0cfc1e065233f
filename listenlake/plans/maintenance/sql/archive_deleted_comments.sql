SELECT c.id AS comment_id, c.user_id, c.track_id, c.content, changed_at AS deleted_at
FROM track_comments c JOIN change_log r ON r.comment_id = c.id
WHERE table_name = 'track_comments' AND op = 'delete'
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY seq) = 1
