WITH lists AS (
    SELECT list_id,
           json_extract(CASE WHEN json_valid(sites_json) THEN sites_json END, '$[*]') AS entries
    FROM site_lists
), entries AS (
    SELECT list_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS site_pos FROM lists
), rules AS (
    SELECT list_id, site_pos, entry ->> 'name' AS site, entry ->> 'link' AS link,
           unnest(json_extract(entry, '$.rules[*]')) AS rule,
           generate_subscripts(json_extract(entry, '$.rules[*]'), 1) AS place
    FROM entries
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY site ORDER BY list_id, site_pos, place) AS rule_pos
    FROM rules
    WHERE site IS NOT NULL
), attributes AS (
    SELECT *, unnest(coalesce(nullif(json_keys(rule, '$[1]'), []), [NULL])) AS attr_name
    FROM numbered
)
SELECT site, rule_pos::INTEGER AS rule_pos, attr_name,
       rule ->> ('/1/' || attr_name) AS attr_value,
       CASE WHEN json_type(rule, '$[0]') = 'VARCHAR' THEN rule ->> '$[0]' END AS tag,
       list_id, site_pos::INTEGER AS site_pos, link
FROM attributes
