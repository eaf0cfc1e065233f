WITH days AS (
    SELECT id, username, subscription_period.lo AS lo, subscription_period.hi AS hi,
           unnest([DATE '2024-02-25', DATE '2024-02-26', DATE '2024-02-27']) AS day
    FROM users WHERE subscription_period IS NOT NULL
), covered AS (
    SELECT * FROM days WHERE (lo <= day) IS NOT FALSE AND (day < hi) IS NOT FALSE
)
SELECT 'active_on' AS search, id AS user_id, username, lo AS period_start, hi AS period_end
FROM covered WHERE day = DATE '2024-02-25'
UNION
SELECT 'overlaps', id, username, lo, hi FROM covered
