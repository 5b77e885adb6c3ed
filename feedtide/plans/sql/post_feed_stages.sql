WITH post_observations AS MATERIALIZED {{post_ingest}},
closed AS (
    SELECT * EXCLUDE (seen, hour_of_day) FROM {{timed_observations}}
    QUALIFY seen < date_trunc('hour', max(seen) OVER ())
), raw AS (
    SELECT subreddit, apicall_date AS snapshotted_on, hour_of_day::INTEGER AS snapshotted_hour,
           count(*) AS raw_rows
    FROM {{timed_observations}}
    GROUP BY ALL
), facts AS (
    SELECT subreddit, snapshotted_on, snapshotted_hour, count(*) AS fact_rows
    FROM (WITH post_observations AS (FROM closed) FROM {{recent_facts}})
    GROUP BY ALL
)
SELECT r.*, coalesce(fact_rows, 0) AS fact_rows,
       m.* EXCLUDE (subreddit, snapshotted_on, snapshotted_hour)
FROM raw r
LEFT JOIN facts f ON f.subreddit IS NOT DISTINCT FROM r.subreddit
    AND f.snapshotted_on = r.snapshotted_on AND f.snapshotted_hour = r.snapshotted_hour
LEFT JOIN {{closed_hour_metrics}} m ON m.subreddit IS NOT DISTINCT FROM r.subreddit
    AND m.snapshotted_on = r.snapshotted_on AND m.snapshotted_hour = r.snapshotted_hour
