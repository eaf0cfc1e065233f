SELECT DISTINCT seq, track_id, new_row.title AS title, changed_at,
       changed_at::TIME >= TIME '09:00' AND changed_at::TIME < TIME '18:00' AS accepted,
       if(accepted, a.user_id, NULL) AS like_user_id
FROM change_log LEFT JOIN artists a ON a.id = artist_id
WHERE table_name = 'tracks' AND op = 'insert' AND track_id IS NOT NULL
