SELECT * FROM {{latest_per_hour}} WHERE snapshotted_on > DATE '2024-03-03'
