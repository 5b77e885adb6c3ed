-- Each fact with its gains since the same post's in the same community one clock hour earlier.
WITH facts AS {{timed_facts}}
SELECT f.*, f.upvote_count::BIGINT - p.upvote_count AS upvotes,
       f.comment_count::BIGINT - p.comment_count AS comments
FROM facts f
JOIN facts p
  ON p.post_id = f.post_id AND p.subreddit IS NOT DISTINCT FROM f.subreddit
 AND p.hour_start = f.hour_start - INTERVAL 1 HOUR
