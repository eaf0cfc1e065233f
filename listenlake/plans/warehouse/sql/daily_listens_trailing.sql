WITH daily AS (
    SELECT listened_at::DATE AS listen_date, count(*) AS listens
    FROM listening_history WHERE listened_at IS NOT NULL GROUP BY ALL
)
SELECT *, (SELECT sum(e.listens) FROM daily e WHERE d.listen_date - e.listen_date BETWEEN 0 AND 7)::BIGINT
              AS listens_trailing
FROM daily d
