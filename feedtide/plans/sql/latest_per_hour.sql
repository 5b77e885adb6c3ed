SELECT DISTINCT ON (apicall_date, hour_of_day, name)
       apicall_date AS snapshotted_on, hour_of_day AS snapshotted_hour, name AS post_id,
       apicall_time AS snapshotted_at, subreddit, ups AS upvote_count, downs AS downvote_count,
       upvote_ratio, num_comments AS comment_count, total_awards_received AS award_count,
       created_at AS post_created_at
FROM {{timed_observations}}
WHERE name IS NOT NULL
ORDER BY seen DESC, post_rank, subreddit, ups, downs, created_utc, upvote_ratio, num_comments,
         total_awards_received, created_at
