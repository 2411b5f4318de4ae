-- uses: clean_transactions
WITH days AS (
    SELECT account_id, date_operation AS spend_date, sum(debit::DECIMAL(18, 2)) AS spent
    FROM clean_transactions WHERE tx_type = 'DEBIT' GROUP BY ALL
), calendar AS (
    SELECT account_id, unnest(generate_series(min(spend_date), max(spend_date), INTERVAL 1 DAY))::DATE AS spend_date
    FROM days GROUP BY account_id
)
SELECT account_id, spend_date, coalesce(spent, 0)::DOUBLE AS spend,
    if(count(*) OVER recent = 30, sum(coalesce(spent, 0)) OVER recent / 30, NULL) AS rolling_30d
FROM calendar LEFT JOIN days USING (account_id, spend_date)
WINDOW recent AS (PARTITION BY account_id ORDER BY spend_date ROWS 29 PRECEDING)
