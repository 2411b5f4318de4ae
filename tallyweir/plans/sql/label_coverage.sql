-- uses: categorize_transactions, winning_corrections
WITH accounts AS (
    SELECT account_id AS id FROM categorize_transactions
    UNION SELECT account_id FROM anomaly_labels
    UNION SELECT account_id FROM category_corrections
)
SELECT id AS account_id,
    (SELECT count(*) FROM anomaly_labels l WHERE l.account_id = id AND is_anomaly IN ('0', '1')) AS total_labels,
    (SELECT count(*) FROM anomaly_labels l WHERE l.account_id = id AND is_anomaly = '1') AS positive_labels,
    (SELECT count(*) FROM anomaly_labels l WHERE l.account_id = id AND is_anomaly = '0') AS negative_labels,
    (SELECT count(*) FROM winning_corrections w WHERE w.account_id = id) AS hand_corrections,
    (SELECT count(*) FROM keyword_rules WHERE rule_set = 'correction') AS pattern_rules,
    (SELECT count(*) FROM categorize_transactions c WHERE c.account_id = id AND corrected_by <> 'none')
        AS transactions_fixed
FROM accounts
