WITH facts AS (
    SELECT *, hour_start = min(hour_start) OVER (PARTITION BY subreddit, post_id) AS is_new
    FROM {{timed_facts}}
), snapshots AS (
    SELECT subreddit, snapshotted_on, snapshotted_hour, list(post_id) AS posts,
           count(*) FILTER (is_new) AS entered,
           coalesce(sum(upvote_count) FILTER (is_new), 0)::BIGINT AS entry_upvotes
    FROM facts
    GROUP BY ALL
), compared AS (
    SELECT *, lag(posts) OVER timeline AS earlier
    FROM snapshots
    WINDOW timeline AS (PARTITION BY subreddit ORDER BY snapshotted_on, snapshotted_hour)
)
SELECT subreddit, snapshotted_on, snapshotted_hour, len(list_intersect(posts, earlier)) AS stayed,
       entered, len(posts) - stayed - entered AS returned, len(earlier) - stayed AS departed,
       entry_upvotes
FROM compared
WHERE earlier IS NOT NULL
