WITH posts AS (
    SELECT apicall_date AS day, hour_of_day, subreddit, name, count(*) AS n,
           max(apicall_time) AS latest
    FROM {{timed_observations}}
    WHERE name IS NOT NULL
    GROUP BY ALL
), audited AS (
    SELECT *,
           CASE WHEN EXISTS (FROM post_snapshots
                             WHERE snapshotted_on = day AND snapshotted_hour = hour_of_day)
                THEN 'frozen' WHEN day <= DATE '2024-03-03' THEN 'aged_out' END AS cause,
           (SELECT snapshotted_at FROM post_snapshots
            WHERE snapshotted_on = day AND snapshotted_hour = hour_of_day AND post_id = name) AS loaded
    FROM posts
)
SELECT day, hour_of_day, subreddit, cause, sum(n)::BIGINT AS observations, count(*) AS posts,
       count(*) - count(loaded) AS missing_posts, count(*) FILTER (loaded < latest) AS stale_posts
FROM audited
WHERE cause IS NOT NULL
GROUP BY ALL
