WITH pointers (table_name, column_name, row_id, missing_id, parent) AS (
    SELECT 'users', 'subscription_id', id, subscription_id, 'subscriptions' FROM users
    UNION ALL SELECT 'artists', 'user_id', id, user_id, 'users' FROM artists
    UNION ALL SELECT 'albums', 'artist_id', id, artist_id, 'artists' FROM albums
    UNION ALL SELECT 'albums', 'genre_id', id, genre_id, 'genres' FROM albums
    UNION ALL SELECT 'tracks', 'album_id', id, album_id, 'albums' FROM tracks
    UNION ALL SELECT 'tracks', 'artist_id', id, artist_id, 'artists' FROM tracks
    UNION ALL SELECT 'tracks', 'genre_id', id, genre_id, 'genres' FROM tracks
    UNION ALL SELECT 'listening_history', 'user_id', id, user_id, 'users' FROM listening_history
    UNION ALL SELECT 'listening_history', 'track_id', id, track_id, 'tracks' FROM listening_history
    UNION ALL SELECT 'track_likes', 'user_id', id, user_id, 'users' FROM track_likes
    UNION ALL SELECT 'track_likes', 'track_id', id, track_id, 'tracks' FROM track_likes
    UNION ALL SELECT 'track_comments', 'user_id', id, user_id, 'users' FROM track_comments
    UNION ALL SELECT 'track_comments', 'track_id', id, track_id, 'tracks' FROM track_comments
    UNION ALL SELECT 'track_comments', 'parent_id', id, parent_id, 'track_comments' FROM track_comments
), ids (parent, id) AS (
    SELECT 'subscriptions', id FROM subscriptions
    UNION ALL SELECT 'genres', id FROM genres
    UNION ALL SELECT 'users', id FROM users
    UNION ALL SELECT 'artists', id FROM artists
    UNION ALL SELECT 'albums', id FROM albums
    UNION ALL SELECT 'tracks', id FROM tracks
    UNION ALL SELECT 'track_comments', id FROM track_comments
)
SELECT table_name, column_name, row_id, missing_id
FROM pointers p
WHERE missing_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ids WHERE ids.parent = p.parent AND id = missing_id)
