WITH post_snapshots AS {{latest_per_hour}}
SELECT subreddit, snapshotted_on, snapshotted_hour, count(*) AS overlapping_posts_between_snapshots,
       sum(new_upvotes)::BIGINT AS upvotes, sum(new_downvotes)::BIGINT AS downvotes,
       sum(new_comments)::BIGINT AS comments, sum(new_awards)::BIGINT AS awards
FROM {{snapshot_deltas}}
GROUP BY ALL
