WITH RECURSIVE parents AS (
    SELECT r.site, title, first(old_title ORDER BY similarity DESC, old_title) AS parent_title
    FROM {{headline_rewrites}} r
    JOIN {{title_debuts}} d ON d.site = r.site AND title = new_title AND first_seen = scraped_at
    GROUP BY ALL
), ancestors AS (
    SELECT *, parent_title AS ancestor, 1 AS steps FROM parents
    UNION ALL
    SELECT a.site, a.title, a.parent_title, p.parent_title, steps + 1
    FROM ancestors a JOIN parents p ON p.site = a.site AND p.title = ancestor
)
SELECT site, title, parent_title, arg_max(ancestor, steps) AS original_title, max(steps) AS edits
FROM ancestors
GROUP BY ALL
