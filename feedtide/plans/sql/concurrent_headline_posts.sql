SELECT name AS post_id, wording, site, min(fetched_at) AS first_matched_at,
       count(DISTINCT capture_id) AS captures
FROM {{worded_posts}} JOIN {{timed_titles}} USING (wording)
WHERE fetched_at BETWEEN seen - INTERVAL 2 HOUR AND seen + INTERVAL 2 HOUR
GROUP BY ALL
