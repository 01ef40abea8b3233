SELECT doc_id,
       (row_number() OVER (PARTITION BY doc_id ORDER BY round(tf * idf, 12) DESC, term))::INTEGER
           AS keyword_no,
       term, tf * idf AS weight
FROM postings JOIN dictionary USING (term)
WHERE idf > 0
QUALIFY keyword_no <= 10
