WITH days(table_name, day, all_rows, different_rows) AS (
    SELECT 'post_observations', apicall_date, count(*), count(DISTINCT o)
    FROM post_observations o GROUP BY apicall_date
    UNION ALL
    SELECT 'scraped_titles', scrape_date, count(*), count(DISTINCT t)
    FROM scraped_titles t GROUP BY scrape_date
)
SELECT table_name, day, day < DATE '2024-03-31' AS closed, all_rows AS rows_before,
       if(closed, different_rows, all_rows) AS rows_after
FROM days
