WITH RECURSIVE threads AS (
    SELECT id, id AS root_id, 0 AS depth FROM track_comments WHERE parent_id IS NULL
    UNION ALL
    SELECT c.id, root_id, depth + 1 FROM threads t JOIN track_comments c ON c.parent_id = t.id
)
SELECT id AS comment_id, root_id, depth, nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS thread_size
FROM track_comments LEFT JOIN threads USING (id)
