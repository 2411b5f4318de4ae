-- uses: ledger_checks
SELECT entry_id, account_id, date_operation, strftime(date_operation, '%Y-%m') AS year_month, description, tx_type,
    debit::DECIMAL(18, 2) AS debit, credit::DECIMAL(18, 2) AS credit, amount::DECIMAL(18, 2) AS amount, source_file
FROM ledger_checks
WHERE date_in_range AND description_filled AND amount_finite AND type_known
