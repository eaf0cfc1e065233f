WITH totals AS (
    SELECT t.title, a.name AS artist_name, g.name AS genre_name, count(*) AS listens
    FROM listening_history l
    JOIN users u ON u.id = l.user_id
    JOIN tracks t ON t.id = l.track_id
    JOIN genres g ON g.id = t.genre_id
    LEFT JOIN artists a ON a.id = t.artist_id
    WHERE listened_at IS NOT NULL
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY listens DESC, title, artist_name NULLS LAST, genre_name) AS position, *
FROM totals
QUALIFY position <= 10
