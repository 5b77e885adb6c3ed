SELECT * FROM {{hourly_metrics_anchored}} WHERE snapshotted_on > DATE '2024-03-03'
