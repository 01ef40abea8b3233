SELECT DISTINCT visit_id, search_id, doc_id, query_text,
       (epoch_us(visited_at) - epoch_us(searched_at)) // 1000 AS delay_ms
FROM result_visits JOIN searches USING (search_id)
WHERE visited_at BETWEEN searched_at AND searched_at + INTERVAL 10 MINUTES
