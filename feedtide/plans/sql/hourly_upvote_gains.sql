-- Each named community's upvote gains over exactly one clock hour, from the raw history.
WITH post_snapshots AS {{latest_per_hour}}
SELECT subreddit, snapshotted_on, snapshotted_hour, sum(new_upvotes)::BIGINT AS upvotes
FROM {{snapshot_deltas}}
WHERE subreddit IS NOT NULL AND new_upvotes IS NOT NULL AND gap_hours = 1
GROUP BY ALL
