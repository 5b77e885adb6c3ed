SELECT wording, site, min(seen) AS first_seen
FROM {{timed_titles}}
WHERE len(words) >= 4
GROUP BY ALL
