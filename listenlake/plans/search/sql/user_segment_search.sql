WITH languages AS (
    SELECT u.id, arg_max(member.value, member.id) AS lang
    FROM users u, json_each(if(json_valid(preferences), preferences, NULL)) member
    WHERE member.key = 'lang'
    GROUP BY u.id
), matches AS (
    SELECT 'country_us' AS search, * FROM users WHERE country = 'US'
    UNION ALL SELECT 'name_prefix', * FROM users WHERE username[:6] = 'user_1' AND country IN ('US', 'UK', 'DE')
    UNION ALL SELECT 'lang_ja', * FROM users WHERE id IN (SELECT id FROM languages WHERE lang::TEXT = '"ja"')
    UNION ALL SELECT 'genres_1_5', * FROM users WHERE list_has_any(favorite_genres, [1, 5])
)
SELECT search, id AS user_id, username, favorite_genres[1] AS first_genre_id FROM matches
