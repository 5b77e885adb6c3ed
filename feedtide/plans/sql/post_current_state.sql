WITH sightings AS (
    SELECT *, snapshotted_on + snapshotted_at::TIME AS seen
    FROM (SELECT *, true AS is_stored FROM post_snapshots
          UNION ALL SELECT *, false FROM {{latest_per_hour}})
)
SELECT post_id, min(seen) OVER (PARTITION BY post_id) AS first_seen, seen AS last_seen, subreddit,
       upvote_count, downvote_count, upvote_ratio, comment_count, award_count, post_created_at
FROM sightings
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY seen DESC, is_stored DESC) = 1
