-- Pages, postings, links, ranks, queries and exports. XML is read with patterns, which is enough
-- for records without a document type and with well-formed attributes.
WITH RECURSIVE
xml_pieces AS (
    SELECT doc_id, piece_no, piece,
           regexp_extract(piece, '^</?([\w:.-]+)', 1) AS tag,
           CASE WHEN tag = '' OR piece LIKE '%/>' THEN 0 WHEN piece LIKE '</%' THEN -1 ELSE 1 END
               AS step
    FROM (
        SELECT doc_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS piece_no
        FROM (
            SELECT doc_id, regexp_extract_all(
                page_xml, '(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<[^<>]*>|&#?\w+;|[^<&]+|.'
            ) AS pieces
            FROM wiki_dump
        )
    )
),
xml_texts AS (
    SELECT *,
           sum(step) OVER so_far AS depth,
           sum(if(tag ~ '(.*:)?title', step, 0)) OVER so_far > 0 AS in_title,
           sum(if(tag ~ '(.*:)?text', step, 0)) OVER so_far > 0 AS in_text,
           CASE WHEN piece IN ('<', '&') THEN NULL
                WHEN piece LIKE '<![CDATA[%' THEN piece[10:-4]
                WHEN piece LIKE '<%' THEN ''
                WHEN piece LIKE '&#%' THEN chr(('0' || piece[3:-2])::INTEGER)
                WHEN piece LIKE '&%'
                    THEN MAP {'amp': '&', 'lt': '<', 'gt': '>', 'quot': '"', 'apos': ''''}
                        [piece[2:-2]]
                ELSE piece END AS chars
    FROM xml_pieces
    WINDOW so_far AS (PARTITION BY doc_id ORDER BY piece_no)
),
xml_records AS (
    SELECT doc_id,
           string_agg(if(in_title, chars, ''), '' ORDER BY piece_no) AS title_text,
           string_agg(if(in_text, chars, ''), '' ORDER BY piece_no) AS body_text,
           string_agg(chars, '' ORDER BY piece_no) AS all_text
    FROM xml_texts
    GROUP BY doc_id
    HAVING count(chars) = count(*)
       AND count_if(tag != '' AND depth = 0) = 1
       AND NOT bool_or(depth < 0 OR depth = 0 AND regexp_matches(chars, '\S'))
       AND list(tag ORDER BY depth, piece_no) FILTER (step = 1)
           IS NOT DISTINCT FROM list(tag ORDER BY depth, piece_no) FILTER (step = -1)
),
wiki_pages AS (
    SELECT doc_id,
           if(name LIKE 'ß%', name, upper(name[:1]) || name[2:]) AS title,
           trim(regexp_replace(body_text, '\s+', ' ', 'g'), ' ') AS body,
           regexp_extract_all(regexp_replace(all_text, '\s+', ' ', 'g'), '\[\[([^\]]+)\]\]', 1)
               AS insides
    FROM (SELECT *, regexp_replace(title_text, '^\s+|\s+$', '', 'g') AS name FROM xml_records)
),
postings AS (
    SELECT doc_id, term, count(*) AS occurrences,
           count(*) / sum(count(*)) OVER (PARTITION BY doc_id) AS tf
    FROM (
        SELECT doc_id, lower(unnest(regexp_extract_all(body, '[a-zA-Z]+'))) AS term FROM wiki_pages
    )
    GROUP BY doc_id, term
),
dictionary AS (
    SELECT term, count(*) AS df, log10((SELECT count(*) FROM wiki_pages) / count(*)) AS idf
    FROM postings
    GROUP BY term
),
links AS (
    SELECT doc_id, title AS source, place, inside,
           if(name LIKE 'ß%', name, upper(name[:1]) || name[2:]) AS target
    FROM (
        SELECT doc_id, title, generate_subscripts(insides, 1) AS place, unnest(insides) AS inside,
               regexp_extract(unnest(insides), '^[^#|]*') AS name
        FROM wiki_pages
    )
    WHERE name != ''
),
nodes AS (SELECT title, count(*) AS n_pages FROM wiki_pages GROUP BY title),
edges AS (
    SELECT source, target, count(*) OVER (PARTITION BY source) AS out_degree
    FROM links JOIN nodes ON target = title
    GROUP BY source, target
),
iterations AS (
    SELECT 0 AS step, title, 1 / sum(n_pages) OVER () AS share, share AS rank, 1::DOUBLE AS change
    FROM nodes
    UNION ALL
    SELECT step + 1, title, share,
           0.85 * coalesce(inflow, 0) + share * (0.15 + 0.85 * dangling_mass) AS next_rank,
           abs(next_rank - rank)
    FROM (
        SELECT *, (SELECT coalesce(sum(rank), 0) FROM iterations ANTI JOIN edges ON source = title)
            AS dangling_mass
        FROM iterations
    )
    LEFT JOIN (
        SELECT target, sum(rank / out_degree) AS inflow
        FROM iterations JOIN edges ON source = title
        GROUP BY target
    ) ON target = title
    WHERE (SELECT sum(change) FROM iterations) >= 0.001
),
ranked_pages AS (
    SELECT doc_id, title, rank AS pagerank
    FROM wiki_pages JOIN iterations USING (title)
    QUALIFY step = max(step) OVER ()
),
searches AS (SELECT DISTINCT * FROM search_log),
query_words AS (
    SELECT query_text, regexp_extract_all(
        regexp_replace(lower(query_text), '^[\x00- ]+|[\x00- ]+$', '', 'g'), '[^\t-\r ]+'
    ) AS words
    FROM (SELECT query_text FROM search_queries UNION SELECT query_text FROM search_log)
),
query_terms AS (
    SELECT query_id, term, count(*) AS term_count, count(*) OVER (PARTITION BY query_id) AS n_terms
    FROM (SELECT query_id, unnest(words) AS term FROM search_queries NATURAL JOIN query_words)
    GROUP BY query_id, term
),
matches AS (
    SELECT query_id, doc_id,
           sum(term_count * idf * tf * idf)
               / nullif(sqrt(sum((term_count * idf) ** 2) * sum((tf * idf) ** 2)), 0) AS cosine
    FROM query_terms JOIN dictionary USING (term) JOIN postings USING (term)
    GROUP BY query_id, doc_id
    HAVING count(*) = max(n_terms)
),
serving_rows AS (
    SELECT MAP {'raw': 'doc', 'id-title-map': 'map', 'rank': 'pagerank', 'index': 'invertedindex'}
               [folder] AS table_name,
           export_id,
           fields[1] AS row_key,
           if(folder = 'rank', NULL, fields[-1]) AS text_value,
           if(has_number, try_cast(fields[2] AS DOUBLE), NULL) AS number_value
    FROM (
        SELECT *, split(line, chr(9)) AS fields, folder IN ('rank', 'index') AS has_number
        FROM export_lines
    )
    WHERE table_name IS NOT NULL AND row_key != '' AND len(fields) = if(folder = 'index', 3, 2)
      AND (NOT has_number OR fields[2] ~ '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    QUALIFY line_no = max(line_no) OVER (PARTITION BY export_id, folder, row_key)
),
exported_postings AS (
    SELECT export_id, row_key AS term,
           try_cast(split_part(piece, ';', 1) AS BIGINT) AS doc_id,
           number_value AS idf,
           try_cast(split_part(piece, ';', 2) AS DOUBLE) AS tf,
           try_cast(split(split_part(piece, ';', 3), ',') AS BIGINT[]) AS offsets
    FROM (
        SELECT export_id, row_key, number_value, unnest(split(text_value, '/')) AS piece,
               generate_subscripts(split(text_value, '/'), 1) AS piece_no
        FROM serving_rows
        WHERE table_name = 'invertedindex'
    )
    WHERE piece ~ '\d{1,18};[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?;\d{1,18}(,\d{1,18})*'
    QUALIFY piece_no = max(piece_no) OVER (PARTITION BY export_id, term, doc_id)
)
