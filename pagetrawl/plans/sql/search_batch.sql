SELECT query_id,
       (row_number() OVER (
           PARTITION BY query_id ORDER BY round(score, 12) DESC NULLS FIRST, doc_id
       ))::INTEGER AS hit_no,
       doc_id, title, score, cosine, pagerank
FROM (SELECT *, 0.7 * cosine + 0.3 * pagerank AS score FROM matches NATURAL JOIN ranked_pages)
QUALIFY hit_no <= 10
