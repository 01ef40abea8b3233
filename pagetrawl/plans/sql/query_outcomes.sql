WITH counted AS (
    SELECT query_id, count(term)::INTEGER AS n_terms,
           (count(term) - count(df))::INTEGER AS n_unknown,
           (SELECT count(*) FROM matches WHERE matches.query_id = saved.query_id) AS n_matches
    FROM search_queries AS saved
    LEFT JOIN query_terms USING (query_id)
    LEFT JOIN dictionary USING (term)
    GROUP BY saved.query_id
)
SELECT query_id,
       CASE WHEN n_terms = 0 THEN 'blank'
            WHEN n_unknown > 0 THEN 'unknown_term'
            WHEN n_matches = 0 THEN 'no_common_page'
            ELSE 'found' END AS outcome,
       n_terms, n_unknown, n_matches
FROM counted
