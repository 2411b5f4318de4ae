-- uses: categorize_transactions, winning_corrections
SELECT entry_id, account_id, tx_id, category, corrected_by, correction_no
FROM categorize_transactions LEFT JOIN winning_corrections USING (account_id, tx_id)
