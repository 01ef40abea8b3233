WITH merged AS (
    SELECT export_id, row_key, count(*) OVER () AS n_documents,
           row_number() OVER (ORDER BY export_id, row_key) - 1 AS merged_id
    FROM serving_rows
    WHERE table_name = 'doc'
)
SELECT term, merged_id, export_id, doc_id, tf,
       log10(n_documents / count(*) OVER (PARTITION BY term)) AS idf, offsets
FROM (SELECT *, doc_id::VARCHAR AS row_key FROM exported_postings)
JOIN merged USING (export_id, row_key)
