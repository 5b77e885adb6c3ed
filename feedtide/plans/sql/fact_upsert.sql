WITH contenders AS (
    SELECT *, true AS is_stored FROM post_snapshots
    UNION ALL SELECT *, false FROM {{latest_per_hour}}
)
SELECT * EXCLUDE (is_stored),
       CASE WHEN is_stored THEN 'kept' WHEN count(*) OVER per_key = 1 THEN 'inserted'
            ELSE 'updated' END AS merge_action
FROM contenders
WINDOW per_key AS (PARTITION BY snapshotted_on, snapshotted_hour, post_id)
QUALIFY row_number() OVER (per_key ORDER BY snapshotted_at DESC, is_stored DESC) = 1
