WITH readings AS (
    SELECT name, seen, ups, min(seen) OVER (PARTITION BY name) AS first_seen,
           unnest([100, 1000, 10000]) AS milestone
    FROM {{timed_observations}}
    WHERE name IS NOT NULL AND ups IS NOT NULL
)
SELECT name AS post_id, milestone, seen AS reached_at, ups AS upvotes,
       date_diff('second', first_seen, seen) AS seconds_tracked
FROM readings
WHERE ups >= milestone
QUALIFY row_number() OVER (PARTITION BY name, milestone ORDER BY seen, ups DESC) = 1
