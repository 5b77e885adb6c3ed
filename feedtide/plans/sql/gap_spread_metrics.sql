WITH sums AS (
    SELECT subreddit, snapshotted_on, snapshotted_hour, sum(new_upvotes) / max(gap_hours) AS upvotes,
           sum(new_comments) / max(gap_hours) AS comments
    FROM {{snapshot_deltas}}
    GROUP BY ALL
), snapshots AS (
    SELECT DISTINCT subreddit, hour_start, upvotes, comments
    FROM {{timed_facts}} LEFT JOIN sums USING (subreddit, snapshotted_on, snapshotted_hour)
    WHERE subreddit IS NOT NULL
), grid AS (
    SELECT subreddit,
           unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM snapshots
    GROUP BY subreddit
)
SELECT g.subreddit, g.hour_start, s.hour_start = g.hour_start AS observed, upvotes, comments
FROM grid g ASOF JOIN snapshots s ON s.subreddit = g.subreddit AND g.hour_start <= s.hour_start
