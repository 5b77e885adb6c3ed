-- The raw post rows of the watched captures, each with its capture.
SELECT capture_id, fetched_at::DATE AS apicall_date,
       strftime(fetched_at, '%H:%M:%S') AS apicall_time, subreddit, name, ups,
       try_cast(trunc((ups - ups * upvote_ratio) / nullif(upvote_ratio, 0)) AS INTEGER) AS downs,
       created_utc, upvote_ratio, num_comments, total_awards_received,
       post_rank::SMALLINT AS post_rank, strftime(created, '%Y-%m-%d %H:%M:%S') AS created_at
FROM {{listed_posts}}
WHERE requested_subreddit IN {{watched_names}}
