-- uses: clean_transactions, savings_monthly
WITH months AS (
    SELECT account_id, year_month, round(sum(if(tx_type = 'CREDIT', credit, 0)), 2) AS checking_credits
    FROM clean_transactions GROUP BY ALL
), salaries AS (
    SELECT account_id, avg(savings_deposits) AS salary FROM savings_monthly WHERE savings_deposits > 0 GROUP BY ALL
), figures AS (
    SELECT months.*, coalesce(savings_deposits, 0) AS savings_deposits,
        coalesce(transfers_to_checking, 0) AS transfers_to_checking, coalesce(salary, 0) AS known_salary,
        CASE WHEN savings_deposits > 0 THEN 'deposits' WHEN year_month >= '2024-09' AND salary > 0 THEN 'estimate'
            ELSE 'checking' END AS income_basis
    FROM months LEFT JOIN savings_monthly USING (account_id, year_month) LEFT JOIN salaries USING (account_id)
)
SELECT * EXCLUDE (income_basis),
    CASE income_basis WHEN 'deposits' THEN savings_deposits + greatest(0, checking_credits - transfers_to_checking)
        WHEN 'estimate' THEN known_salary ELSE checking_credits END AS income,
    income_basis
FROM figures
