SELECT b.title AS album_title, count(*) AS track_count, sum(duration_seconds)::BIGINT AS total_seconds,
       max(duration_seconds) AS longest_seconds, string_agg(t.title, ', ' ORDER BY t.title) AS track_titles
FROM albums b JOIN tracks t ON t.album_id = b.id
GROUP BY b.title
