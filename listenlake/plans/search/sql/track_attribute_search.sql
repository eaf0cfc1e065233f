WITH ratings AS (
    SELECT t.id, arg_max(member.value, member.id) AS explicit
    FROM tracks t, json_each(if(json_valid(metadata), metadata, NULL)) member
    WHERE member.key = 'explicit'
    GROUP BY t.id
), matches AS (
    SELECT 'explicit' AS search, * FROM tracks WHERE id IN (SELECT id FROM ratings WHERE explicit::TEXT = 'true')
    UNION ALL SELECT 'has_rock', * FROM tracks WHERE list_contains(tags, 'rock')
    UNION ALL SELECT 'has_rock_and_live', * FROM tracks WHERE list_has_all(tags, ['rock', 'live'])
    UNION ALL
    SELECT 'only_rock_or_live', * FROM tracks WHERE len(tags) = len([t FOR t IN tags IF t IN ('rock', 'live')])
)
SELECT search, id AS track_id, title FROM matches
