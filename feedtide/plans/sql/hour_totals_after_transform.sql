WITH facts AS (
    SELECT snapshotted_on, snapshotted_hour, count(*) AS n, sum(upvote_count)::BIGINT AS total
    FROM {{fact_backfill}}
    GROUP BY ALL
), metrics AS (
    SELECT snapshotted_on, snapshotted_hour, count(*) AS n, sum(upvotes)::BIGINT AS total
    FROM (FROM subreddit_metrics UNION ALL FROM {{transform_run}})
    GROUP BY ALL
)
SELECT snapshotted_on, snapshotted_hour, coalesce(f.n, 0) AS fact_rows,
       coalesce(m.n, 0) AS metric_rows, f.total AS upvote_total, m.total AS upvote_gain
FROM facts f FULL JOIN metrics m USING (snapshotted_on, snapshotted_hour)
