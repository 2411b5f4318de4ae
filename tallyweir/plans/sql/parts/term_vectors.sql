-- uses: search_documents, route_questions
-- The vectors of all documents, and of the questions as a collection of their own.
WITH texts AS (
    SELECT collection, account_id, doc_key, regexp_extract_all(lower(doc_text), '[\pL\pN_]{2,}') AS w
    FROM (
        SELECT collection, account_id, doc_key, doc_text FROM search_documents
        UNION
        SELECT 'questions', account_id, message_id::VARCHAR, message_body
        FROM advisor_messages SEMI JOIN route_questions USING (message_id)
    )
), counts AS (
    SELECT *, count(*) AS n
    FROM (SELECT * EXCLUDE (w), unnest(w || [w[i] || ' ' || w[i + 1] FOR i IN range(1, len(w))]) AS term FROM texts)
    GROUP BY ALL
), vocabulary AS (
    SELECT term, row_number() OVER (ORDER BY term)::INT - 1 AS dimension,
        1 + ln((1 + (SELECT count(*) FROM texts WHERE collection = 'transactions')) / (1 + holders)) AS idf
    FROM (
        SELECT term, count(*) AS holders FROM counts WHERE collection = 'transactions'
        GROUP BY term ORDER BY sum(n) DESC, term LIMIT 512
    )
)
SELECT collection, account_id, doc_key, dimension, term,
    (1 + ln(n)) * idf / sqrt(sum(pow((1 + ln(n)) * idf, 2)) OVER (PARTITION BY collection, account_id, doc_key))
        AS weight
FROM counts JOIN vocabulary USING (term)
