WITH fetches AS {{title_sets}}, debuts AS {{title_debuts}}
SELECT f.site, f.seen AS scraped_at, date_diff('second', p.seen, f.seen) AS gap_seconds,
       len(list_intersect(f.titles, p.titles)) AS kept, len(f.titles) - kept AS added,
       len(p.titles) - kept AS removed,
       (SELECT count(*) FROM debuts d WHERE d.site = f.site AND d.first_seen = f.seen) AS first_time
FROM fetches f JOIN fetches p ON p.site = f.site AND p.number = f.number - 1
