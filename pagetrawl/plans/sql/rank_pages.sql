SELECT doc_id, title, pagerank FROM ranked_pages
