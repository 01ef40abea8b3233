SELECT title AS target, title AS source, 'page' AS kind FROM wiki_pages
UNION ALL
SELECT target, source, 'link' FROM links
