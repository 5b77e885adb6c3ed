SELECT subreddit, hour_start, sum(comments)::BIGINT AS comments
FROM {{one_hour_pairs}}
WHERE subreddit IS NOT NULL AND comments IS NOT NULL
GROUP BY subreddit, hour_start
