WITH requests AS (
    SELECT DISTINCT seq, user_id, track_id, new_row.content AS content, changed_at
    FROM change_log WHERE table_name = 'track_comments' AND op = 'insert'
)
SELECT seq, (SELECT coalesce(max(id), 0) FROM track_comments) + row_number() OVER (ORDER BY seq) AS id,
       user_id, track_id, content, changed_at AS created_at
FROM requests r
WHERE NOT EXISTS (
        SELECT 1 FROM track_comments c
        WHERE c.user_id = r.user_id AND c.track_id = r.track_id AND c.content = r.content
    )
  AND NOT EXISTS (
        SELECT 1 FROM requests e
        WHERE e.user_id = r.user_id AND e.track_id = r.track_id AND e.content = r.content AND e.seq < r.seq
    )
