-- uses: valid_rows
SELECT account_id, count(*) AS tx_count, min(date_operation) AS date_from, max(date_operation) AS date_to,
    coalesce(sum(debit), 0)::DOUBLE AS total_debit, coalesce(sum(credit), 0)::DOUBLE AS total_credit,
    sum(amount)::DOUBLE AS net_flow, count(DISTINCT year_month) AS month_count,
    count(DISTINCT source_file) AS file_count,
    total_debit / month_count AS avg_monthly_spend, total_credit / month_count AS avg_monthly_income
FROM valid_rows
GROUP BY account_id
