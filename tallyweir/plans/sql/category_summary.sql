-- uses: categorize_transactions
SELECT account_id, category, count(*) AS tx_count, sum(debit::DECIMAL(18, 2))::DOUBLE AS total_spend,
    avg(abs(amount)) AS avg_amount
FROM categorize_transactions
GROUP BY ALL
