-- uses: categorize_transactions
SELECT category, count(*) AS corrected_rows, count(*) FILTER (corrected_by = 'pattern') AS by_pattern,
    count(*) FILTER (corrected_by = 'hand') AS by_hand, count(*) FILTER (category <> rule_category) AS changed_rows,
    count(DISTINCT account_id) AS account_count
FROM categorize_transactions
WHERE corrected_by <> 'none'
GROUP BY category
