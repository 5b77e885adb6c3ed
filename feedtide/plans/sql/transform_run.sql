WITH backfilled AS {{fact_backfill}}
SELECT * FROM (WITH post_snapshots AS (FROM backfilled) FROM {{pending_metrics}})
