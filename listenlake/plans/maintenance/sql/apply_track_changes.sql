WITH log AS (SELECT * FROM change_log WHERE table_name = 'tracks'),
     -- Every version of a row begins with the snapshot or with an insert.
     versions AS (
         SELECT id, NULL::BIGINT AS seq, title, duration_seconds, artist_id, mood, play_count FROM tracks
         UNION
         SELECT track_id, seq, if('title' IN set_columns, new_row.title, NULL),
                if('duration_seconds' IN set_columns, new_row.duration_seconds, NULL), artist_id,
                if('mood' IN set_columns, new_row.mood, NULL), if('play_count' IN set_columns, new_row.play_count, 0)
         FROM log WHERE op = 'insert' AND track_id IS NOT NULL
     ),
     surviving AS (
         SELECT * FROM versions v
         WHERE NOT EXISTS (SELECT 1 FROM log WHERE op = 'truncate' AND (log.seq > v.seq) IS NOT FALSE)
           AND NOT EXISTS (
               SELECT 1 FROM log
               WHERE op IN ('insert', 'delete') AND track_id = v.id AND (log.seq > v.seq) IS NOT FALSE
           )
     )
SELECT v.id,
       coalesce(arg_max([u.new_row.title], u.seq) FILTER ('title' IN set_columns), [v.title])[1] AS title,
       coalesce(
           arg_max([u.new_row.duration_seconds], u.seq) FILTER ('duration_seconds' IN set_columns),
           [v.duration_seconds]
       )[1] AS duration_seconds,
       v.artist_id,
       coalesce(arg_max([u.new_row.mood], u.seq) FILTER ('mood' IN set_columns), [v.mood])[1] AS mood,
       coalesce(arg_max([u.new_row.play_count], u.seq) FILTER ('play_count' IN set_columns), [v.play_count])[1]
           AS play_count,
       coalesce(max(u.seq), v.seq) AS last_seq
FROM surviving v LEFT JOIN log u ON u.op = 'update' AND u.track_id = v.id AND (u.seq > v.seq) IS NOT FALSE
GROUP BY v.id, v.seq, v.title, v.duration_seconds, v.artist_id, v.mood, v.play_count
