WITH facts AS {{timed_facts}}
SELECT f.snapshotted_on, f.snapshotted_hour, f.post_id, f.subreddit, s.gap_hours,
       f.upvote_count::BIGINT - p.upvote_count AS new_upvotes,
       f.downvote_count::BIGINT - p.downvote_count AS new_downvotes,
       f.comment_count::BIGINT - p.comment_count AS new_comments,
       f.award_count::BIGINT - p.award_count AS new_awards
FROM facts f
JOIN {{snapshot_rank}} s
  ON s.subreddit IS NOT DISTINCT FROM f.subreddit AND s.snapshotted_on = f.snapshotted_on
 AND s.snapshotted_hour = f.snapshotted_hour AND s.bridged
JOIN facts p
  ON p.post_id = f.post_id AND p.subreddit IS NOT DISTINCT FROM f.subreddit
 AND p.hour_start = f.hour_start - to_hours(s.gap_hours)
