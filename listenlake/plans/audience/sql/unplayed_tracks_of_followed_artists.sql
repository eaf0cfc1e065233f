WITH requests AS (SELECT * FROM change_log WHERE table_name = 'artist_follows'),
     follows AS (
         SELECT user_id, artist_id
         FROM requests
         WHERE op IN ('insert', 'delete') AND seq > ALL (SELECT seq FROM requests WHERE op = 'truncate')
         GROUP BY ALL
         HAVING arg_max(op, seq) = 'insert' AND user_id IS NOT NULL
     )
SELECT t.id AS track_id, title, artist_id, count(*) AS follower_count
FROM tracks t JOIN follows USING (artist_id)
WHERE NOT EXISTS (SELECT 1 FROM listening_history l WHERE l.track_id = t.id)
GROUP BY ALL
