WITH daily AS (
    SELECT snapshotted_on, subreddit, sum(new_upvotes)::BIGINT AS upvotes
    FROM {{snapshot_deltas}}
    WHERE subreddit IS NOT NULL AND new_upvotes IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, (SELECT 1 + count(*) FROM daily o
               WHERE o.snapshotted_on = d.snapshotted_on AND o.upvotes > d.upvotes)::INTEGER AS day_rank
    FROM daily d
)
SELECT *,
       (SELECT o.day_rank FROM ranked o
        WHERE o.subreddit = r.subreddit AND o.snapshotted_on = r.snapshotted_on - 1)
           - day_rank AS rank_change,
       (SELECT sum(o.upvotes) FROM daily o
        WHERE o.subreddit = r.subreddit
          AND r.snapshotted_on - o.snapshotted_on BETWEEN 0 AND 6)::BIGINT AS upvotes_7d
FROM ranked r
