SELECT id AS listening_id, user_id, listen_duration.lo AS lo, listen_duration.hi AS hi
FROM listening_history
WHERE listen_duration IS NOT NULL AND greatest(listen_duration.lo, 580) < least(listen_duration.hi, 600)
