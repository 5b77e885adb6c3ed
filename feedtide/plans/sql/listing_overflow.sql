WITH listings AS (
    SELECT capture_id, requested_subreddit, fetched_at, count(*)::INTEGER AS children,
           list_distinct(list(name)) AS names
    FROM {{listed_posts}}
    GROUP BY ALL
), compared AS (
    SELECT *, lag(capture_id) OVER polls AS previous_capture_id,
           len(list_intersect(names, lag(names) OVER polls))::INTEGER AS shared_posts
    FROM listings
    WINDOW polls AS (PARTITION BY requested_subreddit ORDER BY fetched_at, capture_id)
)
SELECT capture_id, requested_subreddit, previous_capture_id, children, shared_posts,
       (len(names) - shared_posts)::INTEGER AS new_posts,
       children = 100 AND shared_posts = 0 AS overflow
FROM compared
WHERE previous_capture_id IS NOT NULL
