WITH titles AS {{timed_titles}}
SELECT site, title, count(DISTINCT seen) AS fetches, site_fetches,
       count(DISTINCT scrape_date)::INTEGER AS days, fetches / site_fetches AS share
FROM titles
JOIN (SELECT site, count(DISTINCT seen) AS site_fetches FROM titles GROUP BY site) USING (site)
GROUP BY site, title, site_fetches
HAVING 100 * fetches >= 80 * site_fetches AND days >= 3
