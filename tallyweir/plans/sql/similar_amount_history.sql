-- uses: flagged_debits, clean_transactions
SELECT f.entry_id, row_number() OVER (PARTITION BY f.entry_id ORDER BY m.date_operation, m.entry_id)::INT AS match_rank,
    account_id, f.debit, count(*) OVER (PARTITION BY f.entry_id) AS similar_count, m.entry_id AS match_entry_id,
    m.date_operation AS match_date, m.debit AS match_debit
FROM flagged_debits f JOIN clean_transactions m USING (account_id)
WHERE m.tx_type = 'DEBIT'
    AND m.debit::DECIMAL(18, 2) BETWEEN 0.85 * f.debit::DECIMAL(18, 2) AND 1.15 * f.debit::DECIMAL(18, 2)
QUALIFY match_rank <= 5
