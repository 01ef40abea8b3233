WITH per_search AS (
    SELECT search_id, count(*) AS n_visits, min(hit_no) FILTER (hit_no > 0) AS best_hit,
           sum(dwell_seconds) AS dwell, count(dwell_seconds) AS n_timed
    FROM (SELECT DISTINCT * FROM result_visits)
    GROUP BY search_id
)
SELECT array_to_string(words, ' ') AS normal_query,
       count(*) AS n_searches,
       coalesce(sum(n_visits), 0)::BIGINT AS n_visits,
       count(n_visits) / count(*) AS visit_rate,
       avg(coalesce(1 / best_hit, 0)) AS mean_reciprocal_rank,
       sum(dwell) / sum(n_timed) AS mean_dwell_seconds
FROM searches JOIN query_words USING (query_text) LEFT JOIN per_search USING (search_id)
WHERE len(words) > 0
GROUP BY words
