-- uses: valid_rows, savings_monthly
WITH checking AS (
    SELECT account_id, year_month, sum(debit)::DOUBLE AS paid, sum(credit)::DOUBLE AS received, count(debit) AS debits
    FROM valid_rows GROUP BY ALL
), months AS (
    SELECT account_id, year_month, coalesce(paid, 0) AS total_spend, coalesce(received, 0) AS income_checking,
        coalesce(debits, 0) AS debit_count, coalesce(savings_deposits, 0) AS savings_deposits,
        coalesce(transfers_to_checking, 0) AS transfers_to_checking, coalesce(net_savings, 0) AS net_savings
    FROM checking FULL JOIN savings_monthly USING (account_id, year_month)
)
SELECT *, round(savings_deposits + income_checking, 2) AS total_income,
    round(total_income - total_spend, 2) AS total_net,
    if(total_income = 0, 0, 100 * savings_deposits / total_income) AS savings_rate_pct
FROM months
WHERE year_month >= '2024-09'
