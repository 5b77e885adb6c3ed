WITH moments AS (
    SELECT subreddit, seen, count(*) AS n,
           lag(seen) OVER (PARTITION BY subreddit ORDER BY seen) AS earlier
    FROM {{timed_observations}}
    WHERE subreddit IS NOT NULL
    GROUP BY subreddit, seen
), starts AS (
    SELECT subreddit, seen AS started_at
    FROM moments
    WHERE earlier IS NULL OR seen > earlier + INTERVAL 90 MINUTE
)
SELECT m.subreddit, started_at, max(seen) AS ended_at, sum(n)::BIGINT AS observations
FROM moments m ASOF JOIN starts s ON s.subreddit = m.subreddit AND seen >= started_at
GROUP BY ALL
