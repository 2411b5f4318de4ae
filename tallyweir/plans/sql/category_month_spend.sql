-- uses: categorize_transactions
WITH totals AS (
    SELECT account_id, year_month, category, round(sum(debit), 2) AS spent
    FROM categorize_transactions WHERE tx_type = 'DEBIT' GROUP BY ALL
)
SELECT account_id, year_month, category, coalesce(spent, 0) AS spend,
    lag(spend) OVER (PARTITION BY account_id, category ORDER BY year_month) AS previous_spend
FROM (SELECT DISTINCT account_id, year_month FROM categorize_transactions)
CROSS JOIN (SELECT DISTINCT category FROM totals)
LEFT JOIN totals USING (account_id, year_month, category)
