WITH terms AS (
    SELECT min(scrape_date) AS day, unnest(list_distinct(words)) AS term
    FROM {{timed_titles}}
    GROUP BY site, title, words
), counts AS (
    SELECT day, term, count(*) AS headlines FROM terms GROUP BY ALL
), lifted AS (
    SELECT *, 7 * headlines / (prior_headlines + 7) AS lift
    FROM (SELECT *, (SELECT count(*) FROM terms t
                     WHERE t.term = c.term AND c.day - t.day BETWEEN 1 AND 7) AS prior_headlines
          FROM counts c
          WHERE headlines >= 3)
)
SELECT day, (row_number() OVER ranking)::INTEGER AS position, term, headlines, prior_headlines, lift
FROM lifted
WINDOW ranking AS (PARTITION BY day ORDER BY lift DESC, headlines DESC, term)
QUALIFY position <= 20
