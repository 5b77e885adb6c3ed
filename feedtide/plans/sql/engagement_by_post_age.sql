WITH aged AS (
    SELECT *, try_strptime(post_created_at, '%Y-%m-%d %H:%M:%S') AS created FROM {{one_hour_pairs}}
)
SELECT subreddit, least(date_diff('second', created, seen) // 3600, 48)::INTEGER AS age_hours,
       count(*) AS pairs, avg(upvotes) AS mean_upvotes, median(upvotes) AS median_upvotes,
       avg(comments) AS mean_comments
FROM aged
WHERE upvotes IS NOT NULL AND created <= seen AND created::VARCHAR = post_created_at
GROUP BY ALL
