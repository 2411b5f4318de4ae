-- uses: categorize_transactions
SELECT entry_id, account_id,
    row_number() OVER (PARTITION BY account_id ORDER BY date_operation DESC, entry_id DESC) AS recency_rank,
    date_operation, description, category, tx_type, debit, credit, amount, count(*) OVER account AS selected_count,
    round(sum(debit) OVER account, 2) AS selected_debit, round(sum(credit) OVER account, 2) AS selected_credit,
    round(sum(amount) OVER account, 2) AS selected_net
FROM categorize_transactions
WHERE category = 'TRANSFER' AND abs(amount) >= 50 AND date_operation BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
WINDOW account AS (PARTITION BY account_id)
