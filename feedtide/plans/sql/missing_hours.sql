SELECT * FROM (
    (SELECT 'facts' AS stage, apicall_date AS day, hour_of_day FROM {{timed_observations}}
     EXCEPT SELECT 'facts', snapshotted_on, snapshotted_hour FROM post_snapshots)
    UNION ALL
    (SELECT 'metrics', snapshotted_on, snapshotted_hour FROM post_snapshots
     EXCEPT SELECT 'metrics', snapshotted_on, snapshotted_hour FROM subreddit_metrics)
)
WHERE day > DATE '2024-03-03'
