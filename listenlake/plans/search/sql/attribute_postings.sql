WITH members AS (
    SELECT t.id AS track_id, member.key, arg_max(member.value, member.id) AS written
    FROM tracks t, json_each(if(json_valid(metadata) AND regexp_matches(metadata, '^\s*\{'), metadata, NULL)) member
    GROUP BY ALL
), postings AS (
    SELECT 'tag' AS attribute, 'string' AS value_type, unnest(tags) AS value, id AS track_id FROM tracks
    UNION
    SELECT 'metadata.' || key,
           CASE WHEN written::TEXT LIKE '"%' THEN 'string'
                WHEN written::TEXT IN ('true', 'false') THEN 'boolean'
                WHEN regexp_full_match(written::TEXT, '-?[0-9]+') THEN 'integer' END,
           written ->> '$', track_id
    FROM members
)
SELECT * FROM postings WHERE value_type IS NOT NULL AND value IS NOT NULL
