-- uses: clean_transactions
SELECT account_id, date_operation, spent::DOUBLE AS day_spend,
    sum(spent) OVER (PARTITION BY account_id ORDER BY date_operation RANGE INTERVAL 6 DAYS PRECEDING)::DOUBLE
        AS rolling_7d_spend,
    sum(spent) OVER (PARTITION BY account_id ORDER BY date_operation RANGE INTERVAL 29 DAYS PRECEDING)::DOUBLE
        AS rolling_30d_spend
FROM (SELECT account_id, date_operation, sum(debit::DECIMAL(18, 2)) AS spent FROM clean_transactions GROUP BY ALL)
