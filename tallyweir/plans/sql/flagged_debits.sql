-- uses: categorize_transactions
WITH decisions AS (
    SELECT * FROM anomaly_labels WHERE is_anomaly IN ('0', '1')
    QUALIFY row_number() OVER (PARTITION BY account_id, tx_id ORDER BY label_no DESC) = 1
)
SELECT entry_id, account_id, tx_id, date_operation, year_month, category, debit, is_anomaly::INT AS label,
    your_note AS note
FROM categorize_transactions
SEMI JOIN anomaly_labels USING (account_id, tx_id)
LEFT JOIN decisions USING (account_id, tx_id)
WHERE tx_type = 'DEBIT'
