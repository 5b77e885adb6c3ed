SELECT 'post' AS model, name AS subject, (min(seen) + INTERVAL 6 HOUR)::VARCHAR AS target_time
FROM {{timed_observations}}
WHERE name IS NOT NULL AND ups IS NOT NULL
GROUP BY name
HAVING min(seen) >= DATE '2024-03-25'
UNION
SELECT 'community', subreddit, (snapshotted_on + to_hours(snapshotted_hour + 1))::VARCHAR AS start
FROM {{latest_per_hour}}
WHERE subreddit IS NOT NULL AND start >= '2024-03-25'
