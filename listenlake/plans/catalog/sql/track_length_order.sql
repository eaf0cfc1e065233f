SELECT id AS track_id, duration_seconds, row_number() OVER catalogue AS position,
       dense_rank() OVER (ORDER BY duration_seconds NULLS LAST) AS length_rank,
       duration_seconds::BIGINT - lag(duration_seconds) OVER catalogue AS diff_from_previous,
       (sum(duration_seconds) OVER (catalogue ROWS 1 PRECEDING))::BIGINT AS sum_with_previous,
       lead(id) OVER catalogue AS next_track_id,
       CASE WHEN album_id IS NOT NULL THEN row_number() OVER album END AS album_position,
       CASE WHEN album_id IS NOT NULL THEN count(*) OVER (PARTITION BY album_id) END AS album_size
FROM tracks
WINDOW catalogue AS (ORDER BY duration_seconds NULLS LAST, id),
       album AS (PARTITION BY album_id ORDER BY duration_seconds NULLS LAST, id)
