SELECT name AS post_id, wording, site, first_seen AS headline_first_seen, min(created) AS posted_at,
       date_diff('second', first_seen, posted_at) AS delay_seconds, max(ups) AS peak_upvotes
FROM {{worded_posts}} JOIN {{wording_debuts}} USING (wording)
GROUP BY name, wording, site, first_seen
