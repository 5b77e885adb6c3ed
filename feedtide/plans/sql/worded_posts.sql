-- Post sightings whose title has a wording.
SELECT *, [lower(word) FOR word IN regexp_extract_all(title, '[\p{L}\p{N}]+')] AS words,
       array_to_string(words, ' ') AS wording
FROM {{listed_posts}}
WHERE name IS NOT NULL AND len(words) >= 4
