-- uses: categorize_transactions, flagged_debits, monthly_aggregates, category_summary
SELECT 'transactions' AS collection, account_id, entry_id::VARCHAR AS doc_key,
    concat_ws(' ', date_operation, CASE WHEN debit > 0 THEN 'debit EUR' || round_even(debit, 0)::BIGINT
        WHEN credit > 0 THEN 'credit EUR' || round_even(credit, 0)::BIGINT ELSE tx_type END,
        category, left(description, 120)) AS doc_text,
    debit AS amount_eur
FROM categorize_transactions
UNION ALL
SELECT 'anomalies', account_id, entry_id::VARCHAR, format('ANOMALY {} EUR{} {} flagged: {}',
    date_operation, round_even(debit, 0)::BIGINT, category, left(description, 120)), debit
FROM categorize_transactions SEMI JOIN flagged_debits USING (entry_id)
UNION ALL
SELECT 'summaries', account_id, 'month:' || year_month,
    format('Month {}: income EUR{}, spend EUR{}, net EUR{}, {} transactions', year_month,
        round_even(monthly_income, 0)::BIGINT, round_even(monthly_spend, 0)::BIGINT,
        round_even(monthly_net, 0)::BIGINT, tx_count),
    monthly_spend
FROM monthly_aggregates
UNION ALL
SELECT 'summaries', account_id, 'category:' || category,
    format('Category {}: total spend EUR{}, {} transactions, average EUR{}', category,
        round_even(total_spend, 0)::BIGINT, tx_count, round_even(round(total_spend / tx_count, 9), 0)::BIGINT),
    total_spend
FROM category_summary
