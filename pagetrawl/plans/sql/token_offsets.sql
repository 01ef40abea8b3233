WITH cleaned AS (
    SELECT doc_id, regexp_extract_all(
        regexp_replace(regexp_replace(text, '[\t-\r ]+', ' ', 'g'), '^[\x00- ]+', ''),
        '[^a-zA-Z]*[a-zA-Z]+'
    ) AS runs
    FROM documents
)
SELECT doc_id, run_no - 1 AS token_no, lower(regexp_extract(run, '[a-zA-Z]+')) AS term,
       (sum(length(run)) OVER (PARTITION BY doc_id ORDER BY run_no))::BIGINT - length(term)
           AS char_offset,
       count(*) OVER (PARTITION BY doc_id) AS n_tokens
FROM (SELECT doc_id, unnest(runs) AS run, generate_subscripts(runs, 1) AS run_no FROM cleaned)
