SELECT * FROM subreddit_metrics
WHERE NOT (snapshotted_on = DATE '2024-03-08' AND snapshotted_hour = 0)
UNION ALL
SELECT * FROM {{hourly_metrics_anchored}}
WHERE snapshotted_on = DATE '2024-03-08' AND snapshotted_hour = 0
