-- uses: question_scores
WITH offered AS (
    SELECT *, list_position(['transactions', 'summaries', 'anomalies'], collection) AS precedence FROM question_scores
    QUALIFY row_number() OVER (PARTITION BY message_id, collection ORDER BY score DESC, doc_key) <= 4
)
SELECT message_id,
    row_number() OVER (PARTITION BY message_id ORDER BY score DESC, precedence, doc_key)::INT AS hit_rank,
    account_id, collection, doc_key, score,
    format('[{}] ({}, score={}) {}', hit_rank, collection, round(score::DECIMAL(9, 6), 2)::VARCHAR,
        regexp_replace(doc_text, '^<WS>+|<WS>+$', '', 'g')) AS context_line
FROM offered
QUALIFY hit_rank <= 8
