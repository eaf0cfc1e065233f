WITH requests AS (SELECT * FROM change_log WHERE table_name = 'artist_follows'),
     follows AS (
         SELECT user_id, artist_id
         FROM requests
         WHERE op IN ('insert', 'delete') AND seq > ALL (SELECT seq FROM requests WHERE op = 'truncate')
         GROUP BY ALL
         HAVING arg_max(op, seq) = 'insert'
     )
SELECT a.id AS artist_id, a.name AS artist_name, count(f.user_id) AS follower_count
FROM artists a LEFT JOIN follows f ON f.artist_id = a.id
GROUP BY a.id, a.name
