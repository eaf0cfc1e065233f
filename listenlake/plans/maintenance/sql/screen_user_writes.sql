SELECT DISTINCT seq, op, user_id,
       CASE WHEN op = 'insert' AND 'email' IN set_columns AND NOT contains(new_row.email, '@') THEN 'bad_email'
            WHEN op = 'insert' AND if('username' IN set_columns, new_row.username, NULL) IS NULL
                THEN 'username_missing'
            WHEN op = 'insert' AND u.id IS NOT NULL THEN 'id_taken'
            WHEN op = 'update' AND u.id IS NULL THEN 'unknown_user'
            WHEN op = 'update' AND 'username' IN set_columns AND new_row.username IS DISTINCT FROM u.username
                THEN 'username_changed'
            ELSE 'accepted' END AS verdict
FROM change_log LEFT JOIN users u ON u.id = user_id
WHERE table_name = 'users' AND op IN ('insert', 'update') AND user_id IS NOT NULL
