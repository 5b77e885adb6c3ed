SELECT scrape_date, term, count(*) AS occurrences,
       (sum(count(*)) OVER (PARTITION BY scrape_date))::BIGINT AS total_words
FROM (SELECT scrape_date, unnest(words) AS term FROM {{timed_titles}})
GROUP BY scrape_date, term
QUALIFY occurrences * 400 >= total_words
