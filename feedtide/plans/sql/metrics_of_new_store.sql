-- The metrics after both backfills have run on empty tables.
WITH post_snapshots AS {{recent_facts}}
SELECT * FROM {{recent_metrics}}
