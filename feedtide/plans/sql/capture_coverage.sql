WITH span AS (
    SELECT generate_series(date_trunc('hour', min(fetched_at)), max(fetched_at), INTERVAL 1 HOUR)
    FROM listing_captures
), expected AS (
    SELECT requested_subreddit, unnest((FROM span)) AS hour_start
    FROM (SELECT requested_subreddit FROM listing_captures INTERSECT FROM {{watched_names}})
), tried AS (
    SELECT requested_subreddit, date_trunc('hour', fetched_at) AS hour_start,
           bool_or(children IS NOT NULL) AS readable
    FROM {{listing_children}}
    GROUP BY ALL
), hours AS (
    SELECT *, hour_start::DATE AS day, row_number() OVER today AS place
    FROM expected LEFT JOIN tried USING (requested_subreddit, hour_start)
    WINDOW today AS (PARTITION BY requested_subreddit, hour_start::DATE ORDER BY hour_start)
), gaps AS (
    SELECT *, place - max(if(readable, place, 0)) OVER today AS gap
    FROM hours
    WINDOW today AS (PARTITION BY requested_subreddit, day ORDER BY place)
)
SELECT requested_subreddit, day, (count(*) FILTER (readable))::INTEGER AS captured_hours,
       (count(*) FILTER (NOT readable))::INTEGER AS failed_hours,
       (count(*) FILTER (readable IS NULL))::INTEGER AS missed_hours,
       max(gap)::INTEGER AS longest_gap
FROM gaps
GROUP BY ALL
