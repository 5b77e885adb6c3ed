WITH closed AS (
    SELECT * EXCLUDE (seen, hour_of_day) FROM {{timed_observations}}
    QUALIFY seen < date_trunc('hour', max(seen) OVER ())
)
SELECT * FROM (WITH post_observations AS (FROM closed) FROM {{metrics_of_new_store}})
