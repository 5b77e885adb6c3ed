WITH anchored AS (
    SELECT *, snapshotted_on + unnest([0, 1, 2]) AS anchor FROM {{timed_facts}}
), numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY anchor, subreddit ORDER BY hour_start) AS number
    FROM anchored
)
SELECT f.subreddit, f.snapshotted_on, f.snapshotted_hour,
       count(*) AS overlapping_posts_between_snapshots,
       sum(f.upvote_count::BIGINT - p.upvote_count)::BIGINT AS upvotes,
       sum(f.downvote_count::BIGINT - p.downvote_count)::BIGINT AS downvotes,
       sum(f.comment_count::BIGINT - p.comment_count)::BIGINT AS comments,
       sum(f.award_count::BIGINT - p.award_count)::BIGINT AS awards
FROM numbered f
JOIN numbered p ON p.anchor = f.anchor AND p.post_id = f.post_id AND p.number + 1 = f.number
WHERE f.snapshotted_on = f.anchor
GROUP BY ALL
