-- uses: question_scores
SELECT message_id, row_number() OVER (PARTITION BY message_id ORDER BY score DESC, doc_key::BIGINT)::INT AS hit_rank,
    account_id, doc_key::BIGINT AS entry_id, score, doc_text
FROM question_scores
WHERE collection = 'transactions'
QUALIFY hit_rank <= 8
