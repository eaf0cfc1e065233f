WITH log AS (SELECT * FROM change_log WHERE table_name = 'users' AND user_id IS NOT NULL),
     writes AS (
         SELECT seq, user_id, new_row, unnest(set_columns) AS field
         FROM log w
         WHERE op IN ('insert', 'update')
           AND NOT EXISTS (SELECT 1 FROM log d WHERE d.op = 'delete' AND d.user_id = w.user_id AND d.seq > w.seq)
     )
SELECT 'user:' || user_id AS record_key,
       last(new_row.email ORDER BY seq) FILTER (field = 'email') AS email,
       last(new_row.username ORDER BY seq) FILTER (field = 'username') AS username,
       last(new_row.country ORDER BY seq) FILTER (field = 'country') AS country,
       count(DISTINCT field) AS field_count
FROM writes
WHERE field IN ('email', 'username', 'country')
GROUP BY user_id
