-- uses: build_transaction_features
SELECT entry_id, account_id, date_operation, category, abs_amount AS debit, abs_amount, log_amount, day_of_week,
    is_weekend, month, quarter, is_round_number, rolling_7d_spend, rolling_30d_spend, category_encoded, tx_count,
    avg_tx_amount, debit / coalesce(nullif(avg(debit) OVER same_month, 0), 1) AS amount_vs_monthly_avg,
    debit / coalesce(nullif(avg(debit) OVER same_kind, 0), 1) AS amount_vs_cat_avg,
    if(min(debit) OVER same_kind = max(debit) OVER same_kind, 0,
        (debit - avg(debit) OVER same_kind) / stddev_samp(debit) OVER same_kind) AS amount_z_in_cat,
    least(30, coalesce(date_operation - lag(date_operation) OVER history, 0))::INT AS days_since_last,
    count(*) OVER (PARTITION BY account_id, date_operation) AS tx_same_day
FROM build_transaction_features
WHERE tx_type = 'DEBIT'
WINDOW same_month AS (PARTITION BY account_id, year, month), same_kind AS (PARTITION BY account_id, category),
    history AS (PARTITION BY account_id ORDER BY date_operation, entry_id)
