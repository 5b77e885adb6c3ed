WITH hours AS {{hourly_comments}}
SELECT h.subreddit, h.hour_start::DATE AS snapshotted_on,
       hour(h.hour_start)::INTEGER AS snapshotted_hour, h.comments,
       count(*)::INTEGER AS baseline_hours, avg(b.comments) AS baseline_mean,
       stddev_samp(b.comments) AS baseline_stddev,
       (h.comments - baseline_mean) / baseline_stddev AS z_score
FROM hours h
JOIN hours b
  ON b.subreddit = h.subreddit AND date_diff('hour', b.hour_start, h.hour_start) BETWEEN 1 AND 168
GROUP BY h.subreddit, h.hour_start, h.comments
HAVING baseline_hours >= 12 AND count(DISTINCT b.comments) > 1 AND z_score > 3 + 1e-12
