SELECT 'post_observations' AS table_name, apicall_date AS day, to_json(t)::VARCHAR AS whole_row,
       12 - len(json_keys(json_merge_patch('{}', to_json(t)))) AS null_cells,
       epoch(apicall_time::TIME)::BIGINT AS seconds,
       length(concat(apicall_time, subreddit, name, created_at)) AS code_points,
       coalesce(ups, 0) AS upvotes
FROM post_observations t
UNION ALL
SELECT 'scraped_titles', scrape_date, to_json(t), 0, epoch(scrape_time::TIME)::BIGINT,
       length(concat(scrape_time, site, title)), 0
FROM scraped_titles t
UNION ALL
SELECT 'post_snapshots', snapshotted_on, to_json(t),
       11 - len(json_keys(json_merge_patch('{}', to_json(t)))), epoch(snapshotted_at::TIME)::BIGINT,
       length(concat(post_id, snapshotted_at, subreddit, post_created_at)), coalesce(upvote_count, 0)
FROM post_snapshots t
UNION ALL
SELECT 'subreddit_metrics', snapshotted_on, to_json(t),
       8 - len(json_keys(json_merge_patch('{}', to_json(t)))), 3600 * snapshotted_hour,
       length(concat(subreddit)), coalesce(t.upvotes, 0)
FROM subreddit_metrics t
