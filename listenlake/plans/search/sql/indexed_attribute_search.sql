WITH texts(source, id, text) AS (
    SELECT 'tracks', id, metadata FROM tracks
    UNION ALL SELECT 'users', id, preferences FROM users
    UNION ALL SELECT 'comments', id, reactions FROM track_comments
    UNION ALL SELECT 'listens', id, context FROM listening_history
), members AS (
    SELECT source, t.id, member.key, arg_max(member.value, member.id)::TEXT AS written
    FROM texts t, json_each(if(json_valid(text) AND regexp_matches(text, '^\s*\{'), text, NULL)) member
    GROUP BY ALL
)
SELECT 'explicit_rock' AS search, id AS row_id
FROM members JOIN tracks USING (id)
WHERE source = 'tracks' AND key = 'explicit' AND written = 'true' AND list_contains(tags, 'rock')
UNION ALL
SELECT 'ja_fans', id
FROM members JOIN users USING (id)
WHERE source = 'users' AND key = 'lang' AND written = '"ja"' AND list_has_any(favorite_genres, [1, 5])
UNION ALL
SELECT 'us_english', id
FROM members JOIN users USING (id)
WHERE source = 'users' AND key = 'lang' AND written = '"en"' AND country = 'US'
UNION ALL
SELECT 'three_likes', id FROM members WHERE source = 'comments' AND key = 'like' AND TRY_CAST(written AS DOUBLE) = 3
UNION ALL
SELECT 'shuffled_mix', id
FROM members
WHERE source = 'listens' AND (key = 'source' AND written = '"mix"' OR key = 'shuffle' AND written = 'true')
GROUP BY id
HAVING count(*) = 2
