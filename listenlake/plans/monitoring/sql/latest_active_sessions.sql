SELECT instance, query_id, date_trunc('minute', scraped_at) AS step_start, scraped_at AS sampled_at, active_sessions
FROM statement_stats
WHERE active_sessions IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY instance, query_id, step_start ORDER BY scraped_at DESC) = 1
