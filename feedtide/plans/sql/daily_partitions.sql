WITH stamps(table_name, prefix, day, clock) AS (
    SELECT 'post_observations', 'rd_', apicall_date, apicall_time FROM post_observations
    UNION ALL SELECT 'scraped_titles', 'st_', scrape_date, scrape_time FROM scraped_titles
    UNION ALL SELECT 'post_snapshots', 'frsh_', snapshotted_on, snapshotted_at FROM post_snapshots
)
SELECT table_name, prefix || strftime(day, '%Y_%m_%d') AS partition_name, day AS from_date,
       day + 1 AS to_date, count(*) AS row_count, count(DISTINCT hour(clock::TIME)) AS hour_count
FROM stamps
GROUP BY table_name, prefix, day
