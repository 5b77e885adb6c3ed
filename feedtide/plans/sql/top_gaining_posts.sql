WITH gainers AS (
    SELECT subreddit, snapshotted_on, post_id, sum(new_upvotes)::BIGINT AS upvotes,
           sum(new_comments)::BIGINT AS comments
    FROM {{snapshot_deltas}}
    WHERE new_upvotes IS NOT NULL
    GROUP BY ALL
    HAVING upvotes > 0
)
SELECT subreddit, snapshotted_on,
       (row_number() OVER (per_day ORDER BY upvotes DESC, post_id))::INTEGER AS position,
       post_id, upvotes, comments, upvotes / sum(upvotes) OVER per_day AS share
FROM gainers
WINDOW per_day AS (PARTITION BY subreddit, snapshotted_on)
QUALIFY position <= 5
