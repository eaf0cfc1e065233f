SELECT country, count(*) AS user_count FROM users GROUP BY ALL ORDER BY user_count DESC, country NULLS LAST
