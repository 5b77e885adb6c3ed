SELECT capture_id, 0 AS post_rank,
       CASE WHEN coalesce(body, '') = '' THEN 'no_body'
            WHEN document IS NULL THEN 'not_json'
            ELSE 'no_children' END AS reason,
       requested_subreddit
FROM {{listing_children}}
WHERE children IS NULL
UNION ALL
SELECT * FROM (
    SELECT capture_id, post_rank::INTEGER,
           unnest([CASE WHEN name IS NULL THEN 'no_name' END,
                   CASE WHEN ups IS NULL THEN 'no_ups' END,
                   CASE WHEN created_utc IS NULL THEN 'no_created_utc' END,
                   CASE WHEN upvote_ratio IS NULL THEN 'no_upvote_ratio' END,
                   CASE WHEN upvote_ratio = 0 THEN 'zero_ratio' END]) AS reason,
           requested_subreddit
    FROM {{listed_posts}}
)
WHERE reason IS NOT NULL
