WITH spans AS (
    SELECT id, listened_at, listen_duration.hi::BIGINT - listen_duration.lo AS span
    FROM listening_history WHERE listened_at IS NOT NULL
)
SELECT id AS listening_id, listened_at, if(span < 0, 0, span) AS seconds,
       avg(seconds) OVER (
           ORDER BY listened_at RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 24 HOURS FOLLOWING
       ) AS mean_seconds
FROM spans
