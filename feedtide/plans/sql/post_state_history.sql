WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY hour_start)
              - row_number() OVER (PARTITION BY post_id, subreddit, upvote_count, downvote_count,
                                                comment_count, award_count ORDER BY hour_start) AS run
    FROM {{timed_facts}}
), versions AS (
    SELECT post_id, min(hour_start) AS valid_from, count(*) AS snapshots, subreddit, upvote_count,
           downvote_count, comment_count, award_count, run
    FROM runs
    GROUP BY ALL
)
SELECT post_id, (row_number() OVER history)::INTEGER AS version, valid_from,
       lead(valid_from) OVER history AS valid_to, * EXCLUDE (post_id, valid_from, run)
FROM versions
WINDOW history AS (PARTITION BY post_id ORDER BY valid_from)
