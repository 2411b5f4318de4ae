-- uses: search_all_collections
SELECT message_id, account_id, count(*)::INT AS hit_count,
    string_agg(context_line, chr(10) ORDER BY hit_rank) AS search_context
FROM search_all_collections
GROUP BY ALL
