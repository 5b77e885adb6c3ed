WITH hours AS (
    SELECT subreddit, snapshotted_on, snapshotted_hour, hour_start, count(*) AS posts
    FROM {{timed_facts}}
    GROUP BY ALL
)
SELECT h.subreddit, h.snapshotted_on, h.snapshotted_hour,
       (count(earlier.hour_start) + 1)::INTEGER AS date_hour_rank, h.posts,
       date_diff('hour', max(earlier.hour_start), h.hour_start)::INTEGER AS gap_hours,
       coalesce(max(earlier.snapshotted_on) >= h.snapshotted_on - 2, false) AS bridged
FROM hours h
LEFT JOIN hours earlier
       ON earlier.subreddit IS NOT DISTINCT FROM h.subreddit AND earlier.hour_start < h.hour_start
GROUP BY h.subreddit, h.snapshotted_on, h.snapshotted_hour, h.hour_start, h.posts
