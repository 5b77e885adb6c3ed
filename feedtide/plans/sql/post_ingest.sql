SELECT * EXCLUDE (capture_id) FROM {{traced_posts}}
