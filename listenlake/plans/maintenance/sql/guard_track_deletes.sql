WITH requested AS (
    SELECT DISTINCT track_id FROM change_log WHERE table_name = 'tracks' AND op = 'delete' AND track_id IS NOT NULL
)
SELECT track_id, count(k.id) AS like_count,
       CASE WHEN track_id NOT IN (SELECT id FROM tracks) THEN 'absent'
            WHEN count(k.id) > 10 THEN 'blocked'
            ELSE 'deleted' END AS verdict
FROM requested LEFT JOIN track_likes k USING (track_id)
GROUP BY track_id
