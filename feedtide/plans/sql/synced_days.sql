WITH upserted AS MATERIALIZED (
    SELECT * EXCLUDE (merge_action) FROM {{fact_upsert}}
), repaired AS MATERIALIZED (
    FROM subreddit_metrics WHERE snapshotted_on <= DATE '2024-03-03'
    UNION ALL FROM (WITH post_snapshots AS (FROM upserted) FROM {{recent_metrics}})
), both_times AS (
    SELECT *, 0 AS remains FROM {{row_measures}}
    UNION ALL
    SELECT *, 1 FROM (
        WITH post_snapshots AS (FROM upserted), subreddit_metrics AS (FROM repaired)
        FROM {{row_measures}}
    )
)
SELECT table_name, day,
       CASE WHEN min(remains) = 1 THEN 'added'
            WHEN max(remains) = 0 THEN 'removed'
            WHEN list_sort(list(whole_row) FILTER (remains = 0))
                 = list_sort(list(whole_row) FILTER (remains = 1)) THEN 'kept'
            ELSE 'replaced' END AS sync_action,
       sum(remains)::BIGINT AS row_count, sum(remains * null_cells)::BIGINT AS null_values,
       sum(remains * seconds)::BIGINT AS seconds_total,
       sum(remains * code_points)::BIGINT AS text_length,
       sum(remains * upvotes)::BIGINT AS upvote_total
FROM both_times
GROUP BY table_name, day
