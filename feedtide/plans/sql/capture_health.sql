WITH captures(feed, source, fetched_at, succeeded) AS (
    SELECT 'listings', requested_subreddit, fetched_at, http_status = 200 AND body <> ''
    FROM listing_captures
    UNION ALL
    SELECT 'pages', site, fetched_at, http_status = 200 AND octet_length(html) > 0
    FROM page_captures
)
SELECT feed, source, date_trunc('hour', fetched_at) - to_hours(back) AS period_start,
       count(*) AS captures, count(*) FILTER (succeeded IS NOT true) AS failures,
       max(fetched_at) FILTER (succeeded) AS last_success
FROM (SELECT *, unnest(range(6)) AS back FROM captures)
GROUP BY ALL
