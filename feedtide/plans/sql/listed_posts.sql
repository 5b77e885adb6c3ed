-- The first 100 posts of every readable capture.
WITH children AS (
    SELECT capture_id, requested_subreddit, fetched_at,
           unnest(children) -> '$.data' AS post, generate_subscripts(children, 1) AS post_rank
    FROM {{listing_children}}
)
SELECT capture_id, requested_subreddit, fetched_at, post_rank,
       post ->> 'subreddit' AS subreddit, post ->> 'name' AS name, post ->> 'title' AS title,
       CASE WHEN json_type(post, 'ups') LIKE '%BIGINT'
            THEN try_cast(post ->> 'ups' AS INTEGER) END AS ups,
       CASE WHEN json_type(post, 'num_comments') LIKE '%BIGINT'
            THEN try_cast(post ->> 'num_comments' AS INTEGER) END AS num_comments,
       CASE WHEN json_type(post, 'total_awards_received') LIKE '%BIGINT'
            THEN try_cast(post ->> 'total_awards_received' AS INTEGER) END AS total_awards_received,
       CASE WHEN json_type(post, 'created_utc') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(post ->> 'created_utc' AS DOUBLE) END AS created_utc,
       CASE WHEN json_type(post, 'upvote_ratio') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(post ->> 'upvote_ratio' AS DOUBLE) END AS upvote_ratio,
       CASE WHEN created_utc >= -62135596800 AND created_utc < 253402300800
            THEN make_timestamp(floor(created_utc)::BIGINT * 1000000) END AS created
FROM children
WHERE post_rank <= 100
