WITH members AS (
    SELECT id, date_trunc('month', date_joined)::DATE AS cohort_month FROM users WHERE date_joined < DATE '2026-02-01'
), months AS (
    SELECT cohort_month, count(*) AS cohort_users,
           unnest(range(date_diff('month', cohort_month, DATE '2026-02-01')))::INTEGER AS month_index
    FROM members
    GROUP BY cohort_month
), plays AS (
    SELECT cohort_month, date_diff('month', cohort_month, listened_at::DATE) AS month_index, user_id
    FROM listening_history JOIN members m ON m.id = user_id
)
SELECT cohort_month, months.month_index, cohort_users, count(DISTINCT user_id) AS active_users, count(user_id) AS listens,
       (2000 * count(DISTINCT user_id) + cohort_users) // (2 * cohort_users) / 10 AS retention_pct
FROM months LEFT JOIN plays USING (cohort_month, month_index)
GROUP BY cohort_month, months.month_index, cohort_users
