SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY place))::INTEGER AS link_no, target,
       if(contains(inside, '|'), inside[strpos(inside, '|') + 1:], NULL) AS label,
       title IS NOT NULL AS resolved
FROM links LEFT JOIN nodes ON target = title
