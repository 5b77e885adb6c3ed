SELECT *, (count(*) OVER shared)::INTEGER AS sites,
       first_value(site) OVER (shared ORDER BY first_seen, site) AS first_site,
       date_diff('second', min(first_seen) OVER shared, first_seen) AS lag_seconds
FROM {{wording_debuts}}
WINDOW shared AS (PARTITION BY wording)
QUALIFY sites >= 2
