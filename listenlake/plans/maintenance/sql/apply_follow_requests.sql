WITH requests AS (
    SELECT DISTINCT seq, op, user_id, artist_id, changed_at FROM change_log WHERE table_name = 'artist_follows'
), standing AS (
    SELECT * FROM requests i
    WHERE op = 'insert' AND coalesce(user_id, artist_id) IS NOT NULL
      AND seq > ALL (SELECT seq FROM requests WHERE op = 'truncate')
      AND NOT EXISTS (
          SELECT 1 FROM requests d
          WHERE d.op = 'delete' AND d.user_id = i.user_id AND d.artist_id = i.artist_id AND d.seq > i.seq
      )
)
SELECT seq, user_id, artist_id, changed_at AS created_at
FROM standing i
WHERE NOT EXISTS (
    SELECT 1 FROM standing e WHERE e.user_id = i.user_id AND e.artist_id = i.artist_id AND e.seq < i.seq
)
