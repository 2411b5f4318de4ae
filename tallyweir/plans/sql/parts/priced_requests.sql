-- uses: ledger_figures
-- Every request twice: as it was filed, and completed from the ledger.
WITH forms AS (
    SELECT *, coalesce(property_price, 200000) AS price, coalesce(term_years, 20) * 12 AS n,
        coalesce(annual_rate_pct, 3.5) / 1200 AS r,
        coalesce(deposit, if(completed, ledger_savings, 0)) AS paid_down,
        coalesce(net_salary, if(completed, ledger_salary, 0)) + coalesce(other_income, 0) AS income,
        coalesce(fixed_charges, if(completed, ledger_fixed_charges, 0)) + coalesce(existing_loans, 0) AS charges
    FROM loan_requests JOIN ledger_figures USING (request_id), (VALUES (false), (true)) AS versions(completed)
)
SELECT *, price - paid_down AS principal,
    if(r > 0, principal * r / (1 - pow(1 + r, -n)), principal / n) AS loan_payment,
    principal * coalesce(insurance_rate_pct, 0.3) / 1200 AS insurance, loan_payment + insurance AS monthly_payment,
    income - charges - monthly_payment AS residual,
    if(income > 0, 100 * (charges + monthly_payment) / income, 0) AS debt_ratio_pct,
    if(price > 0, 100 * paid_down / price, 0) AS deposit_pct,
    monthly_payment - coalesce(current_rent, 0) AS payment_jump,
    debt_ratio_pct <= 35 AS debt_ratio_ok, residual >= 700 AS residual_ok, deposit_pct >= 10 AS deposit_ok,
    payment_jump <= 0.15 * income AS payment_jump_ok,
    debt_ratio_ok::INT + residual_ok::INT + deposit_ok::INT + payment_jump_ok::INT AS tests_passed,
    CASE WHEN tests_passed = 4 THEN 'SOLID' WHEN tests_passed >= 2 THEN 'AVERAGE' ELSE 'RISKY' END AS verdict,
    if(r > 0, greatest(0, (0.35 * income - charges) * (1 - pow(1 + r, -n)) / r), 0) AS max_loan,
    loan_payment * n - principal AS total_interest, insurance * n AS total_insurance
FROM forms
