SELECT capture_id, requested_subreddit, fetched_at, post_rank::SMALLINT AS post_rank, subreddit,
       name, ups, created_utc, upvote_ratio, num_comments, total_awards_received, title
FROM {{listed_posts}}
