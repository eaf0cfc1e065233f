SELECT t.id AS track_id, c.id AS comment_id, title, content, created_at,
       CASE WHEN t.id IS NOT NULL THEN count(c.id) OVER (PARTITION BY t.id) END AS track_comment_count
FROM tracks t FULL JOIN track_comments c ON c.track_id = t.id
