SELECT a.id AS artist_id, a.name AS artist_name, a.user_id, u.username
FROM artists a LEFT JOIN users u ON u.id = a.user_id
