SELECT site, title, min(seen) AS first_seen FROM {{timed_titles}} WHERE title <> '' GROUP BY ALL
