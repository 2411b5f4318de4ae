SELECT account_id, tx_id, correction_no, regexp_replace(correct_category, '^<WS>+|<WS>+$', '', 'g') AS by_hand
FROM category_corrections
WHERE NOT regexp_full_match(correct_category, '<WS>*') AND tx_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id, tx_id ORDER BY correction_no DESC) = 1
