SELECT apicall_date, subreddit, count(*) AS observations, count(*) - count(DISTINCT o) AS repeats,
       count(*) - count(name) AS nameless,
       count(*) FILTER (list_count([ups, downs, num_comments, total_awards_received]) < 4)
           AS incomplete,
       count(*) - count(*) FILTER (upvote_ratio > 0 AND upvote_ratio <= 1) AS bad_ratio,
       count(*) FILTER (floor(created_utc) > epoch(seen)) AS created_later,
       count(name) FILTER (communities > 1) AS shared_posts
FROM (SELECT *, count(DISTINCT [subreddit]) OVER (PARTITION BY name) AS communities
      FROM {{timed_observations}}) o
GROUP BY apicall_date, subreddit
