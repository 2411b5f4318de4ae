SELECT 'anomaly_labels' AS sheet, label_no AS row_no, account_id, tx_id AS match_key, is_anomaly AS label_value,
    nullif(your_note, '') AS note
FROM anomaly_labels WHERE tx_id <> '' AND is_anomaly IN ('0', '1')
UNION ALL
SELECT 'category_corrections', correction_no, account_id, tx_id,
    regexp_replace(correct_category, '^<WS>+|<WS>+$', '', 'g'), NULL
FROM category_corrections WHERE tx_id <> '' AND NOT regexp_full_match(correct_category, '<WS>*')
UNION ALL
SELECT 'manual_labels', sheet_row, account_id, description, category, NULL
FROM manual_labels WHERE description <> '' AND NOT regexp_full_match(category, '<WS>*')
