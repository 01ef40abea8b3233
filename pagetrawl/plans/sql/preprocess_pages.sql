SELECT doc_id, title, body FROM wiki_pages
