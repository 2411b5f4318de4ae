-- uses: priced_requests
SELECT request_id, account_id, ledger_salary, ledger_fixed_charges, ledger_savings, principal, monthly_payment,
    debt_ratio_pct, tests_passed, verdict, max_loan
FROM priced_requests
WHERE completed
