WITH distances AS (
    SELECT n, id AS listening_id, user_id, sqrt(pow(location.x - x, 2) + pow(location.y - y, 2)) AS distance
    FROM listening_history, (VALUES (1, 37.6173, 55.7558), (2, 0, 0), (3, -150, -60)) centres(n, x, y)
    WHERE isfinite(location.x) AND isfinite(location.y)
)
SELECT 'circle_' || n AS lookup, listening_id, user_id, distance FROM distances WHERE distance <= 5
UNION ALL
SELECT 'nearest_' || n, listening_id, user_id, distance
FROM distances
QUALIFY row_number() OVER (PARTITION BY n ORDER BY distance, listening_id) <= 10
UNION ALL
SELECT 'overlap', id, user_id, NULL
FROM listening_history
WHERE listen_duration IS NOT NULL AND greatest(listen_duration.lo, 580) < least(listen_duration.hi, 600)
