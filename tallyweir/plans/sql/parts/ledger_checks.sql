SELECT *,
    coalesce(date_operation BETWEEN DATE '2020-01-01' AND DATE '2028-01-01', false) AS date_in_range,
    coalesce(NOT regexp_full_match(description, '<WS>*'), false) AS description_filled,
    coalesce(isfinite(amount), false) AS amount_finite,
    coalesce(tx_type IN ('DEBIT', 'CREDIT', 'BOTH', 'UNKNOWN'), false) AS type_known
FROM bank_transactions
