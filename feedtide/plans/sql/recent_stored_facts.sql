SELECT * FROM post_snapshots WHERE snapshotted_on > DATE '2024-03-03'
