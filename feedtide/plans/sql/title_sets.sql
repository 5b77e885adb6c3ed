-- Each fetch with its number within the site and its set of non-empty titles.
SELECT site, seen, list_distinct(list(nullif(title, ''))) AS titles,
       row_number() OVER (PARTITION BY site ORDER BY seen) AS number
FROM {{timed_titles}}
GROUP BY site, seen
