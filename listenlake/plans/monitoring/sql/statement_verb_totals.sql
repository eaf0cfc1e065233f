SELECT instance, scraped_at, upper(ltrim(query, ' ')[:6]) AS verb, sum(calls)::BIGINT AS calls,
       sum(rows_total)::BIGINT AS rows_total
FROM (SELECT DISTINCT * FROM statement_stats)
WHERE verb IN ('SELECT', 'INSERT', 'UPDATE', 'DELETE')
GROUP BY ALL
