SELECT date_trunc('week', date_joined)::DATE AS week_start, count(*) AS new_users
FROM users
WHERE date_joined IS NOT NULL
GROUP BY ALL
