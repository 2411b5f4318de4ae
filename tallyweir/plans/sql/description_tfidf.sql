-- uses: clean_descriptions, chronological_split
WITH texts AS (
    SELECT entry_id, regexp_extract_all(lower(description_clean), '[\pL\pN_]{2,}') AS w
    FROM clean_descriptions SEMI JOIN chronological_split USING (entry_id)
), counts AS (
    SELECT entry_id, term, count(*)::INT AS term_count
    FROM (SELECT entry_id, unnest(w || [w[i] || ' ' || w[i + 1] FOR i IN range(1, len(w))]) AS term FROM texts)
    GROUP BY ALL
), vocabulary AS (
    SELECT term, count(*) AS doc_count FROM counts GROUP BY term HAVING doc_count >= 2
    ORDER BY sum(term_count) DESC, term LIMIT 500
), weighted AS (
    SELECT *, (1 + ln(term_count)) * (1 + ln((1 + (SELECT count(*) FROM texts)) / (1 + doc_count))) AS raw
    FROM counts JOIN vocabulary USING (term)
)
SELECT entry_id, term, term_count, doc_count, raw / sqrt(sum(raw * raw) OVER (PARTITION BY entry_id)) AS weight
FROM weighted
