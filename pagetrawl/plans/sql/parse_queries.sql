SELECT query_id, term, term_count::INTEGER AS term_count, coalesce(df, 0) AS df, idf,
       term_count * idf AS weight
FROM query_terms LEFT JOIN dictionary USING (term)
