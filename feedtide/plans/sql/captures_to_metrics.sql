WITH post_observations AS {{post_ingest}}
SELECT * FROM {{metrics_of_new_store}}
