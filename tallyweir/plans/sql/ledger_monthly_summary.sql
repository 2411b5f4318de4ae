-- uses: valid_rows
SELECT account_id, year_month, coalesce(sum(debit), 0)::DOUBLE AS total_debit,
    coalesce(sum(credit), 0)::DOUBLE AS total_credit, count(*) AS tx_count, sum(amount)::DOUBLE AS net_amount
FROM valid_rows
GROUP BY ALL
