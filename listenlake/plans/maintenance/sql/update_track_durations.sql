WITH requests AS (
    SELECT DISTINCT seq, track_id, new_row.duration_seconds AS seconds
    FROM change_log
    WHERE table_name = 'tracks' AND op = 'update' AND 'duration_seconds' IN set_columns
)
SELECT t.id AS track_id, duration_seconds AS old_seconds,
       coalesce(arg_max(seconds, seq) FILTER (seconds >= 0), duration_seconds) AS new_seconds,
       count(seq) FILTER (seconds >= 0) AS accepted, count(seq) FILTER (seconds < 0 OR seconds IS NULL) AS rejected
FROM tracks t LEFT JOIN requests r ON r.track_id = t.id
GROUP BY t.id, duration_seconds
