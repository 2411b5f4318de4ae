-- uses: categorize_transactions
WITH common AS (
    SELECT * FROM categorize_transactions QUALIFY count(*) OVER (PARTITION BY category) >= 5
), parts AS (
    SELECT *, greatest(1, count(*) OVER (PARTITION BY account_id) * 15 // 100) AS h,
        row_number() OVER (PARTITION BY account_id ORDER BY date_operation DESC, entry_id DESC) AS age,
        CASE WHEN age <= h THEN 'test' WHEN age <= 2 * h THEN 'validation' ELSE 'train' END AS split
    FROM common
)
SELECT entry_id, account_id, category, split, count(*) OVER (PARTITION BY split) AS split_rows,
    if(split = 'train', split_rows, NULL) / count(DISTINCT category) OVER (PARTITION BY split)
        / count(*) OVER (PARTITION BY split, category) AS class_weight
FROM parts
