WITH changes AS (
    SELECT DISTINCT seq, op, comment_id, user_id, track_id, new_row.content AS content
    FROM change_log
    WHERE table_name = 'track_comments'
), added AS (
    SELECT (SELECT coalesce(max(id), 0) FROM track_comments) + row_number() OVER (ORDER BY seq) AS id, content, seq
    FROM changes r
    WHERE op = 'insert'
      AND NOT EXISTS (
          FROM track_comments c WHERE c.user_id = r.user_id AND c.track_id = r.track_id AND c.content = r.content
      )
      AND NOT EXISTS (
          FROM changes e
          WHERE e.op = 'insert' AND e.seq < r.seq
            AND e.user_id = r.user_id AND e.track_id = r.track_id AND e.content = r.content
      )
), surviving AS (
    SELECT id AS comment_id, content
    FROM (SELECT * FROM added UNION ALL SELECT id, content, NULL FROM track_comments) c
    WHERE NOT EXISTS (FROM changes d WHERE d.op = 'delete' AND d.comment_id = c.id AND (d.seq < c.seq) IS NOT TRUE)
), words AS (
    SELECT comment_id, lower(unnest(regexp_extract_all(content, '[\pL\p{Nd}]+'))) AS word FROM surviving
), postings AS (
    SELECT DISTINCT regexp_replace(word, '^(.{3,}?)(ing|ed|es|e|s)$', '\1') AS term, comment_id
    FROM words
    WHERE word NOT IN ('a', 'an', 'and', 'for', 'in', 'is', 'it', 'of', 'on', 'the', 'this', 'to', 'with')
)
SELECT term, comment_id, count(*) OVER (PARTITION BY term) AS comment_count FROM postings
