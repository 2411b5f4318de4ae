-- uses: clean_transactions
SELECT account_id, year_month, coalesce(COLUMNS('day$'), 0)::DOUBLE
FROM (
    SELECT account_id, year_month, lower(dayname(date_operation)) AS name, debit::DECIMAL(18, 2) AS debit
    FROM clean_transactions WHERE tx_type = 'DEBIT'
) PIVOT (sum(debit) FOR name IN ('monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday'))
