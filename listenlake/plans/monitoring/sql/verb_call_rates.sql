WITH samples AS (
    SELECT instance, upper(ltrim(query, ' ')[:6]) AS verb, scraped_at, sum(calls) AS calls
    FROM (SELECT DISTINCT * FROM statement_stats)
    WHERE verb IN ('SELECT', 'INSERT', 'UPDATE', 'DELETE')
    GROUP BY ALL
), pairs AS (
    SELECT instance, verb, lag(scraped_at) OVER series AS since, scraped_at AS until,
           if(calls < lag(calls) OVER series, calls, calls - lag(calls) OVER series) AS increase
    FROM samples
    WINDOW series AS (PARTITION BY instance, verb ORDER BY scraped_at)
)
SELECT s.instance, s.verb, scraped_at, sum(increase) / epoch(scraped_at - min(since)) AS calls_per_second
FROM samples s
LEFT JOIN pairs p
  ON p.instance = s.instance AND p.verb = s.verb AND since >= scraped_at - INTERVAL 30 SECONDS AND until <= scraped_at
GROUP BY s.instance, s.verb, scraped_at
