-- uses: priced_requests
SELECT request_id, account_id, principal, total_interest, total_insurance,
    principal + total_interest + total_insurance AS total_cost, deposit_pct, payment_jump,
    debt_ratio_ok, residual_ok, deposit_ok, payment_jump_ok
FROM priced_requests
WHERE NOT completed
