SELECT title, n_pages, count(target) AS out_degree,
       coalesce(list(target ORDER BY target) FILTER (target IS NOT NULL), []) AS targets
FROM nodes LEFT JOIN edges ON source = title
GROUP BY title, n_pages
