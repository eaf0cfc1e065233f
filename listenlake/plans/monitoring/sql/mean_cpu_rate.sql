WITH samples AS (
    SELECT DISTINCT instance, query_id, scraped_at, cpu_seconds,
           time_bucket(INTERVAL 15 SECONDS, scraped_at) AS slot
    FROM statement_stats WHERE isfinite(cpu_seconds)
), placed AS (
    SELECT *, unnest(generate_series(slot, scraped_at + INTERVAL 5 MINUTES, INTERVAL 15 SECONDS)) AS grid_time
    FROM samples
), steps AS (
    SELECT *, lag(cpu_seconds) OVER (PARTITION BY grid_time, instance, query_id ORDER BY scraped_at) AS earlier
    FROM placed WHERE grid_time >= scraped_at
), rates AS (
    SELECT grid_time,
           sum(if(cpu_seconds < earlier, cpu_seconds, cpu_seconds - earlier))
               / epoch(max(scraped_at) - min(scraped_at)) AS rate
    FROM steps GROUP BY grid_time, instance, query_id HAVING count(*) > 1
)
SELECT grid_time, count(*) AS series_count, 1000 * avg(rate) AS cpu_ms_per_second FROM rates GROUP BY grid_time
