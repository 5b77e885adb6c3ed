SELECT * FROM subreddit_metrics UNION ALL SELECT * FROM {{pending_metrics}}
