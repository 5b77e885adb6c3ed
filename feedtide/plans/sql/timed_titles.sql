-- Title rows with their time, their words in order, and their wording.
SELECT *, scrape_date + scrape_time::TIME AS seen,
       [lower(word) FOR word IN regexp_extract_all(title, '[\p{L}\p{N}]+')] AS words,
       array_to_string(words, ' ') AS wording
FROM scraped_titles
