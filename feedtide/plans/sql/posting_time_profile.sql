WITH usable AS (
    SELECT * FROM {{timed_observations}}
    WHERE COLUMNS(['name', 'subreddit', 'ups', 'created_utc']) IS NOT NULL
), posts AS (
    SELECT subreddit, name, make_timestamp(floor(min(created_utc))::BIGINT * 1000000) AS created,
           floor(min(created_utc)) + 6 * 3600 AS mark
    FROM usable
    GROUP BY subreddit, name
), readings AS (
    SELECT subreddit, name, epoch(seen) AS second, max(ups)::DOUBLE AS ups FROM usable GROUP BY ALL
)
SELECT p.subreddit, isodow(created)::INTEGER AS weekday, hour(created)::INTEGER AS hour_of_day,
       count(*) AS posts,
       avg(if(a.second = b.second, a.ups,
              (a.ups * (b.second - mark) + b.ups * (mark - a.second)) / (b.second - a.second)))
           AS mean_upvotes
FROM posts p
ASOF JOIN readings a ON a.subreddit = p.subreddit AND a.name = p.name AND mark >= a.second
ASOF JOIN readings b ON b.subreddit = p.subreddit AND b.name = p.name AND mark <= b.second
GROUP BY ALL
