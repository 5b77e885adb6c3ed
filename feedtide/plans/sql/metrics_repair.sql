WITH both_sides AS (
    SELECT *, true AS is_stored FROM subreddit_metrics WHERE snapshotted_on > DATE '2024-03-03'
    UNION ALL SELECT *, false FROM {{recent_metrics}}
)
SELECT subreddit, snapshotted_on, snapshotted_hour,
       max(COLUMNS('overlapping.*|.*votes|comments|awards')) FILTER (NOT is_stored),
       count(*) FILTER (is_stored) AS stored_rows,
       CASE WHEN stored_rows = 0 THEN 'inserted'
            WHEN stored_rows = count(*) THEN 'deleted'
            WHEN stored_rows = 1 AND count(DISTINCT [overlapping_posts_between_snapshots, upvotes,
                                                     downvotes, comments, awards]) = 1 THEN 'kept'
            ELSE 'replaced' END AS repair_action
FROM both_sides
GROUP BY subreddit, snapshotted_on, snapshotted_hour
