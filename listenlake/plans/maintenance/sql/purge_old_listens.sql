SELECT date_trunc('month', listened_at)::DATE AS month_start,
       count(*) FILTER (listened_at < TIMESTAMP '2024-02-01') AS rows_deleted,
       count(*) FILTER (listened_at >= TIMESTAMP '2024-02-01' OR listened_at IS NULL) AS rows_kept
FROM listening_history
GROUP BY ALL
