SELECT *, snapshotted_on + snapshotted_at::TIME AS seen,
       snapshotted_on + to_hours(snapshotted_hour) AS hour_start
FROM post_snapshots
