SELECT doc_id, dump_file,
       CASE WHEN page_xml IS NULL OR NOT regexp_matches(page_xml, '[!-\x{10FFFF}]') THEN 'missing'
            WHEN title IS NULL THEN 'malformed'
            WHEN title = '' THEN 'untitled'
            WHEN doc_id > min(doc_id) OVER (PARTITION BY page_xml) THEN 'repeated_record'
            WHEN doc_id > min(doc_id) OVER (PARTITION BY title) THEN 'repeated_title'
            WHEN NOT regexp_matches(body, '[a-zA-Z]') THEN 'no_terms'
            ELSE 'ok' END AS status,
       if(title != '', min(doc_id) OVER (PARTITION BY title), NULL) AS first_doc_id
FROM wiki_dump LEFT JOIN wiki_pages USING (doc_id)
