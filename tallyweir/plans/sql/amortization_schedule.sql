-- uses: priced_requests
WITH RECURSIVE balances AS (
    SELECT request_id, 0 AS month_no, account_id, principal AS remaining_balance, r, n, loan_payment
    FROM priced_requests WHERE NOT completed AND principal > 0
    UNION ALL
    SELECT request_id, month_no + 1, account_id,
        if(month_no + 1 = n, 0, greatest(0, remaining_balance * (1 + r) - loan_payment)), r, n, loan_payment
    FROM balances WHERE month_no < n
)
SELECT request_id, month_no, account_id, remaining_balance FROM balances
