WITH words AS (
    SELECT id, lower(unnest(regexp_extract_all(concat_ws(' ', title, lyrics), '[\pL\p{Nd}]+'))) AS word FROM tracks
), terms AS (
    SELECT DISTINCT id,
           CASE WHEN word LIKE '___%ing' THEN word[:-4]
                WHEN word LIKE '___%ed' OR word LIKE '___%es' THEN word[:-3]
                WHEN word LIKE '___%e' OR word LIKE '___%s' THEN word[:-2]
                ELSE word END AS term
    FROM words
    WHERE word NOT IN ('a', 'an', 'and', 'for', 'in', 'is', 'it', 'of', 'on', 'the', 'this', 'to', 'with')
)
SELECT id AS track_id, coalesce(string_agg(term, ' ' ORDER BY term), '') AS terms, count(term) AS term_count
FROM tracks LEFT JOIN terms USING (id)
GROUP BY id
