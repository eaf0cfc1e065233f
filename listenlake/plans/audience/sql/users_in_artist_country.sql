SELECT id AS user_id, username, country FROM users WHERE country = (SELECT country FROM artists WHERE id = 1)
