SELECT batch_id, table_name, op, min(changed_at) AS logged_at,
       count(DISTINCT seq) FILTER (coalesce(user_id, track_id, artist_id, comment_id, subscription_id) IS NOT NULL)
           AS rows_touched,
       row_number() OVER (ORDER BY min(changed_at) DESC, batch_id DESC, table_name, op) <= 50 AS is_recent
FROM change_log
WHERE op IN ('insert', 'update')
GROUP BY batch_id, table_name, op
