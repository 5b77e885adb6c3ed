WITH keys(table_name, day, hour_of_day, key_value, row_count, distinct_rows) AS (
    SELECT 'post_observations', apicall_date, hour_of_day, name, count(*), count(DISTINCT o)
    FROM {{timed_observations}} o GROUP BY ALL
    UNION ALL
    SELECT 'post_snapshots', snapshotted_on, snapshotted_hour, post_id, count(*), count(DISTINCT f)
    FROM post_snapshots f GROUP BY ALL
    UNION ALL
    SELECT 'subreddit_metrics', snapshotted_on, snapshotted_hour, subreddit, count(*),
           count(DISTINCT m)
    FROM subreddit_metrics m GROUP BY ALL
)
SELECT table_name, day, hour_of_day, key_value,
       CASE WHEN key_value IS NULL AND table_name <> 'subreddit_metrics' THEN 'null_key'
            WHEN row_count > 1 THEN 'repeated_key' END AS violation,
       row_count, distinct_rows
FROM keys
WHERE violation IS NOT NULL
