-- uses: clean_transactions
WITH months AS (
    SELECT account_id, year_month, sum(credit::DECIMAL(18, 2)) AS income, sum(debit::DECIMAL(18, 2)) AS spend,
        sum(amount::DECIMAL(18, 2)) AS net, count(*) AS tx_count, avg(abs(amount)) AS avg_tx_amount,
        max(abs(amount)) AS max_tx_amount
    FROM clean_transactions GROUP BY ALL
)
SELECT account_id, year_month, income::DOUBLE AS monthly_income, spend::DOUBLE AS monthly_spend,
    net::DOUBLE AS monthly_net, tx_count, avg_tx_amount, max_tx_amount,
    if(income = 0, 0, greatest(-1, (income - spend) / income)) AS savings_rate, (net < 0)::INT AS overdraft_risk,
    50 + if(income > 1500, 15, 0) + if(income > 0 AND income - spend > 0.1 * income, 10, 0) + if(net > 0, 10, 0)
        - if(net < 0, 20, 0) - if(spend > 0.9 * income, 10, 0) - if(max_tx_amount > 500, 5, 0) AS credit_score,
    CASE WHEN credit_score <= 40 THEN 'HIGH_RISK' WHEN credit_score <= 70 THEN 'MEDIUM_RISK' ELSE 'LOW_RISK' END
        AS credit_risk_label
FROM months
