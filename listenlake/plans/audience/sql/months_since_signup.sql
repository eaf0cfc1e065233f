WITH months AS (
    SELECT id, date_joined,
           unnest(generate_series(date_trunc('month', date_joined), DATE '2026-02-01', INTERVAL 1 MONTH)) AS first_day
    FROM users
    WHERE date_joined <= DATE '2026-02-01'
)
SELECT id AS user_id, first_day::DATE AS month_start, date_diff('month', date_joined, first_day) AS month_index
FROM months
