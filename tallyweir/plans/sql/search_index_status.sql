-- uses: search_documents
SELECT collection, count(doc_key) AS document_count, document_count > 0 AS indexed
FROM (VALUES ('transactions'), ('summaries'), ('anomalies')) AS collections(collection)
LEFT JOIN search_documents USING (collection)
GROUP BY collection
