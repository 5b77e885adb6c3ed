WITH held AS (
    SELECT site, seen, number, number = max(number) OVER (PARTITION BY site) AS is_last,
           unnest(titles) AS title
    FROM {{title_sets}}
), runs AS (
    SELECT *, number - row_number() OVER (PARTITION BY site, title ORDER BY number) AS run FROM held
)
SELECT site, title, (row_number() OVER (PARTITION BY site, title ORDER BY run))::INTEGER AS spell,
       min(seen) AS first_seen, max(seen) AS last_seen, count(*) AS fetches,
       bool_or(is_last) AS still_up
FROM runs
GROUP BY site, title, run
