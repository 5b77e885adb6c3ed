SELECT * FROM {{recent_metrics}}
ANTI JOIN subreddit_metrics USING (snapshotted_on, snapshotted_hour)
