SELECT export_id, term, doc_id, idf, tf, offsets FROM exported_postings
