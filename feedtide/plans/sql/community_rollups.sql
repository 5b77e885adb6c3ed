WITH grains AS (
    SELECT *, unnest(['day', 'day', 'week', 'week']) AS grain,
           unnest([false, true, false, true]) AS is_total
    FROM {{snapshot_deltas}}
)
SELECT grain, date_trunc(grain, snapshotted_on)::DATE AS period_start, is_total,
       if(is_total, NULL, subreddit) AS subreddit, count(*) AS pairs,
       count(DISTINCT post_id) AS posts,
       sum(new_upvotes)::BIGINT AS upvotes, sum(new_downvotes)::BIGINT AS downvotes,
       sum(new_comments)::BIGINT AS comments, sum(new_awards)::BIGINT AS awards
FROM grains
GROUP BY 1, 2, 3, 4
