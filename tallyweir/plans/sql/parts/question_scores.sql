-- uses: term_vectors, search_documents, route_questions
WITH products AS (
    SELECT q.doc_key::BIGINT AS message_id, d.collection, d.doc_key, sum(q.weight * d.weight) AS cosine
    FROM term_vectors q JOIN term_vectors d USING (account_id, dimension)
    WHERE q.collection = 'questions' GROUP BY ALL
)
SELECT message_id, account_id, collection, doc_key, doc_text, round(coalesce(cosine, 0), 6) AS score
FROM route_questions JOIN search_documents USING (account_id) LEFT JOIN products USING (message_id, collection, doc_key)
