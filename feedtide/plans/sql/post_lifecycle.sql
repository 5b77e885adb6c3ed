SELECT name AS post_id, min(seen) AS first_seen, max(seen) AS last_seen,
       count(DISTINCT date_trunc('hour', seen))::INTEGER AS hours_seen,
       max(post_rank)::INTEGER AS deepest_rank, max(ups) AS peak_upvotes,
       min(seen) FILTER (ups = peak) AS peak_at, min(seen) FILTER (ups >= peak / 2) AS half_peak_at,
       max(num_comments) AS peak_comments
FROM {{timed_observations}}
JOIN (SELECT name, max(ups) AS peak FROM post_observations GROUP BY name) USING (name)
GROUP BY name
