-- Each capture with its children; null if the body is unreadable.
SELECT *,
       CASE WHEN json_type(document, '$.data.children') = 'ARRAY'
            THEN json_extract(document, '$.data.children[*]') END AS children
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM listing_captures)
