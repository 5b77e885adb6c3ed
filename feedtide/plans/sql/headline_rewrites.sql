WITH fetches AS {{title_sets}}, changes AS (
    SELECT f.site, f.seen AS scraped_at,
           [title FOR title IN p.titles IF NOT list_contains(f.titles, title)] AS gone,
           [title FOR title IN f.titles IF NOT list_contains(p.titles, title)] AS come
    FROM fetches f JOIN fetches p ON p.site = f.site AND p.number = f.number - 1
), pairs AS (
    SELECT site, scraped_at, old_title, unnest(come) AS new_title
    FROM (SELECT *, unnest(gone) AS old_title FROM changes)
), word_sets AS (
    SELECT DISTINCT title, list_sort(list_distinct(words)) AS word_set
    FROM {{timed_titles}}
    WHERE list_unique(words) >= 4
)
SELECT pairs.*,
       len(list_intersect(a.word_set, b.word_set)) / list_unique(a.word_set || b.word_set)
           AS similarity
FROM pairs JOIN word_sets a ON a.title = old_title JOIN word_sets b ON b.title = new_title
WHERE similarity >= 3 / 5
