SELECT id AS listening_id, user_id, location.x AS x, location.y AS y,
       sqrt(pow(x - 37.6173, 2) + pow(y - 55.7558, 2)) AS distance
FROM listening_history
WHERE isfinite(x) AND isfinite(y) AND distance <= 5
