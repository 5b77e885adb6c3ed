SELECT subreddit, (row_number() OVER (ORDER BY subreddit))::INTEGER AS position,
       count(*) AS mentions,
       (SELECT count(*) FROM listing_captures WHERE requested_subreddit = subreddit) AS captures
FROM {{watched_names}}
GROUP BY subreddit
