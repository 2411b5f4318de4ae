-- uses: categorize_transactions
WITH truth AS (
    SELECT * FROM manual_labels
    WHERE category IN (SELECT category FROM categorize_transactions GROUP BY category HAVING count(*) >= 5)
    QUALIFY row_number() OVER (PARTITION BY account_id, description ORDER BY sheet_row) = 1
)
SELECT truth.category AS true_category, rule_category AS predicted_category
FROM truth JOIN categorize_transactions USING (account_id, description)
QUALIFY row_number() OVER (PARTITION BY sheet_row ORDER BY date_operation, entry_id) = 1
