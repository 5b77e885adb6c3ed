SELECT * FROM post_snapshots
UNION ALL
SELECT * FROM {{recent_facts}} ANTI JOIN post_snapshots USING (snapshotted_on, snapshotted_hour)
