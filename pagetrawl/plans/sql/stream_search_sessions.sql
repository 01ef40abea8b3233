WITH compared AS (
    SELECT searcher_id, searched_at, search_id,
           coalesce(searched_at - lag(searched_at) OVER in_order > INTERVAL 30 MINUTES, true)
               AS opens,
           coalesce(words, []) != lag(coalesce(words, [])) OVER in_order AS reworded
    FROM searches LEFT JOIN query_words USING (query_text)
    WHERE searcher_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY searcher_id ORDER BY searched_at, search_id)
),
numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY searcher_id ORDER BY searched_at, search_id)
        AS session_no
    FROM compared
)
SELECT searcher_id, min(searched_at) AS started_at, max(searched_at) AS ended_at,
       count(*) AS n_searches, count(*) FILTER (reworded AND NOT opens) AS n_rewordings
FROM numbered
GROUP BY searcher_id, session_no
