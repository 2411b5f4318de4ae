-- uses: salary_payments, valid_rows
SELECT request_id,
    coalesce((SELECT credit FROM salary_payments s WHERE s.account_id = r.account_id AND recency_rank = 1), 0)
        AS ledger_salary,
    round_even(coalesce((
        SELECT sum(debit) FROM valid_rows v
        WHERE v.account_id = r.account_id AND tx_type = 'DEBIT' AND date_operation >= DATE '2025-08-01' AND EXISTS (
            SELECT 1 FROM keyword_rules
            WHERE rule_set = 'fixed_charge' AND regexp_matches(upper(description), match_expr)
        )
    ), 0) / 6, 0) AS ledger_fixed_charges,
    greatest(0, (SELECT round(sum(amount), 2) FROM savings_movements m WHERE m.account_id = r.account_id))
        AS ledger_savings
FROM loan_requests r
