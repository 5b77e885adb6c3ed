WITH debuts AS {{title_debuts}}, scraped AS (
    SELECT date_trunc('hour', seen) AS news_hour, count(DISTINCT site) AS sites
    FROM {{timed_titles}}
    GROUP BY ALL
), flow AS (
    SELECT news_hour,
           (SELECT count(*) FROM debuts WHERE date_trunc('hour', first_seen) = news_hour) / sites AS news
    FROM scraped
), lagged AS (
    SELECT *, unnest([0, 1, 2, 3]) AS lag_hours FROM {{hourly_comments}}
)
SELECT subreddit, lag_hours, count(*) AS hours,
       CASE WHEN hours >= 3 AND count(DISTINCT comments) > 1 AND count(DISTINCT news) > 1
            THEN corr(comments, news) END AS correlation
FROM lagged JOIN flow ON news_hour = hour_start - to_hours(lag_hours)
GROUP BY subreddit, lag_hours
