-- uses: priced_requests
SELECT request_id, account_id, principal, loan_payment, monthly_payment, residual, debt_ratio_pct, tests_passed,
    verdict, max_loan, total_interest, total_insurance
FROM priced_requests
WHERE NOT completed
