-- uses: categorize_transactions, monthly_aggregates, stream_rolling_spend
SELECT entry_id, account_id, date_operation, description, tx_type, amount, category,
    year(date_operation)::INT AS year, month(date_operation)::INT AS month, day(date_operation)::INT AS day,
    isodow(date_operation)::INT - 1 AS day_of_week, week(date_operation)::INT AS week_of_year,
    (day_of_week >= 5)::INT AS is_weekend, quarter(date_operation)::INT AS quarter,
    least(2, (day(date_operation)::INT - 1) // 10) AS month_part_encoded,
    abs(amount) AS abs_amount, ln(1 + abs_amount) AS log_amount, (abs_amount % 10 = 0)::INT AS is_round_number,
    rolling_7d_spend, rolling_30d_spend, monthly_income, monthly_spend, monthly_net, tx_count, avg_tx_amount,
    max_tx_amount, savings_rate, credit_score, credit_risk_label, (tx_type = 'CREDIT')::INT AS type_encoded,
    dense_rank() OVER (ORDER BY category)::INT - 1 AS category_encoded
FROM categorize_transactions
JOIN monthly_aggregates USING (account_id, year_month)
JOIN stream_rolling_spend USING (account_id, date_operation)
