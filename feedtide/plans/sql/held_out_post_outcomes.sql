-- The rows of the post forecast, without the prediction.
WITH readings AS (
    SELECT name, seen, max(ups) AS ups
    FROM {{timed_observations}}
    WHERE name IS NOT NULL AND ups IS NOT NULL
    GROUP BY ALL
), debuts AS (
    SELECT name, min(seen) AS first_seen, arg_min(ups, seen) AS first_upvotes
    FROM readings
    GROUP BY name
)
SELECT name AS post_id, first_seen, first_upvotes, arg_min(ups, seen) AS later_upvotes
FROM debuts JOIN readings USING (name)
WHERE first_seen >= DATE '2024-03-25'
  AND seen - first_seen BETWEEN INTERVAL 6 HOUR AND INTERVAL 12 HOUR
GROUP BY ALL
