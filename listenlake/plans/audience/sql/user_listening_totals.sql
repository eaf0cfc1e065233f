SELECT u.id AS user_id, count(t.id) AS listen_count, coalesce(sum(duration_seconds), 0)::BIGINT AS total_seconds,
       trunc(coalesce(sum(duration_seconds), 0) / nullif(count(t.id), 0))::BIGINT AS seconds_per_listen,
       (SELECT count(*) FROM track_likes k WHERE k.user_id = u.id) AS like_count
FROM users u LEFT JOIN listening_history l ON l.user_id = u.id LEFT JOIN tracks t ON t.id = l.track_id
GROUP BY u.id
