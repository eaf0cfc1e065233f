WITH facts AS (
    SELECT l.*, t.title, a.name AS artist, g.name AS genre, u.country, s.name AS plan
    FROM listening_history l
    JOIN users u ON u.id = l.user_id
    JOIN tracks t ON t.id = l.track_id
    JOIN genres g ON g.id = t.genre_id
    LEFT JOIN artists a ON a.id = t.artist_id
    LEFT JOIN subscriptions s ON s.id = u.subscription_id
    WHERE listened_at IS NOT NULL
), labelled(report, label_1, label_2, label_3, user_id, completed) AS (
    SELECT 'top_tracks', title, artist, genre, user_id, completed FROM facts
    UNION ALL SELECT 'daily', strftime(listened_at, '%Y-%m-%d'), NULL, NULL, user_id, completed FROM facts
    UNION ALL SELECT 'genres', genre, NULL, NULL, user_id, completed FROM facts
    UNION ALL SELECT 'segments', country, plan, NULL, user_id, completed FROM facts
    UNION ALL SELECT 'devices', device, platform, NULL, user_id, completed FROM facts
), totals AS (
    SELECT report, label_1, label_2, label_3, count(*) AS n, count(DISTINCT user_id) AS people,
           count(*) FILTER (completed IS NOT FALSE) AS done
    FROM labelled
    GROUP BY ALL
)
SELECT report,
       if(report = 'devices', coalesce(t.label_1, 'unknown'), t.label_1) AS label_1,
       if(report = 'devices', coalesce(t.label_2, 'unknown'), t.label_2) AS label_2,
       label_3,
       n AS listens,
       if(report IN ('daily', 'genres', 'segments'), people, NULL) AS users,
       if(report IN ('daily', 'segments'), (2000 * done + n) // (2 * n) / 10, NULL) AS completion_pct,
       if(report = 'segments', (20 * n + people) // (2 * people) / 10, NULL) AS listens_per_user
FROM totals t
QUALIFY report <> 'top_tracks'
     OR row_number() OVER (PARTITION BY report ORDER BY n DESC, t.label_1, t.label_2 NULLS LAST, label_3) <= 10
