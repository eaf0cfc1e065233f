WITH played AS (SELECT user_id, track_id FROM listening_history),
     liked AS (SELECT user_id, track_id FROM track_likes),
     audience AS (FROM played UNION FROM liked),
     also_liked AS (FROM played INTERSECT FROM liked),
     also_commented AS (FROM played INTERSECT SELECT user_id, track_id FROM track_comments)
SELECT a.user_id, a.track_id, k.user_id IS NOT NULL AS played_and_liked, c.user_id IS NOT NULL AS played_and_commented
FROM audience a LEFT JOIN also_liked k USING (user_id, track_id) LEFT JOIN also_commented c USING (user_id, track_id)
WHERE a.user_id IS NOT NULL AND a.track_id IS NOT NULL
