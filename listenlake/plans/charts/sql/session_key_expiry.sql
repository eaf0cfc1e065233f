WITH latest AS (
    SELECT user_id, device, epoch_us(listened_at + INTERVAL 30 DAYS) - epoch_us(TIMESTAMP '2026-02-01') AS micros_left
    FROM listening_history
    WHERE listened_at <= TIMESTAMP '2026-02-01'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY listened_at DESC, id DESC) = 1
)
SELECT u.id AS user_id, micros_left IS NOT NULL AS is_live, device AS value,
       coalesce(micros_left // 1000000, -2) AS ttl_seconds
FROM users u LEFT JOIN latest l ON l.user_id = u.id AND micros_left >= 0
