-- uses: categorize_transactions
SELECT account_id, upper(category) AS category, count(*) AS debit_count, avg(debit) AS mean_debit,
    median(debit) AS median_debit, stddev_samp(debit) AS std_debit, min(debit) AS min_debit, max(debit) AS max_debit
FROM categorize_transactions
WHERE tx_type = 'DEBIT' AND debit > 0
GROUP BY account_id, upper(category)
