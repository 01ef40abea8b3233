SELECT term, df, sum(occurrences)::BIGINT AS occurrences,
       (SELECT count(*) FROM wiki_pages) AS n_pages, idf, max(tf) AS max_tf
FROM postings JOIN dictionary USING (term)
GROUP BY term, df, idf
