-- uses: credit_months
SELECT account_id, year_month, recency_rank <= 8 AS is_test, spend,
    lag(spend, 1) OVER history AS spend_lag1, lag(spend, 2) OVER history AS spend_lag2,
    lag(spend, 3) OVER history AS spend_lag3,
    lag(income, 1) OVER history AS income_lag1, lag(income, 2) OVER history AS income_lag2,
    avg(spend) OVER three AS spend_roll3_mean, stddev_samp(spend) OVER three AS spend_roll3_std,
    avg(spend) OVER six AS spend_roll6_mean, max(spend) OVER six AS spend_roll6_max,
    spend_lag1 - spend_lag3 AS spend_trend, right(year_month, 2)::INT AS month_num,
    (month_num IN (11, 12))::INT AS is_year_end, (month_num IN (1, 2))::INT AS is_year_start,
    (month_num + 2) // 3 AS quarter, lag(overdraft) OVER history AS overdraft_lag1,
    lag(expense_volatility) OVER history AS volatility_lag1, lag(savings_rate) OVER history AS savings_rate_lag1,
    lag(tx_count) OVER history AS tx_count_lag1, dscr, debt_payments
FROM credit_months
WINDOW history AS (PARTITION BY account_id ORDER BY year_month),
    three AS (PARTITION BY account_id ORDER BY year_month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
    six AS (PARTITION BY account_id ORDER BY year_month ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
QUALIFY row_number() OVER history >= 8
