-- uses: categorize_transactions, monthly_true_income
-- Quotients pass through a longer decimal, so that exact halves are seen as such.
WITH months AS (
    SELECT account_id, year_month, count(*) AS tx_count, coalesce(sum(paid), 0) AS spent,
        coalesce(avg(paid), 0) AS mean_paid, coalesce(max(paid), 0) AS most_paid,
        coalesce(sum(paid) FILTER (category IN ('INSURANCE', 'TELECOM', 'BANKING_FEES', 'UTILITIES')), 0) AS debt,
        sum(paid) FILTER (category IN ('GROCERIES', 'INSURANCE', 'RENT', 'UTILITIES', 'HEALTH', 'TELECOM'))
            / nullif(spent, 0) AS essential_ratio,
        sum(paid) FILTER (category IN ('RESTAURANTS', 'ENTERTAINMENT', 'SHOPPING', 'TRAVEL', 'AI_SERVICES'))
            / nullif(spent, 0) AS discretionary_ratio,
        sum(paid) FILTER (category = 'CASH') / nullif(spent, 0) AS cash_ratio,
        sum(paid) FILTER (category = 'TRANSFER') / nullif(spent, 0) AS transfer_ratio
    FROM (SELECT *, if(tx_type = 'DEBIT', debit::DECIMAL(18, 2), NULL) AS paid FROM categorize_transactions)
    GROUP BY account_id, year_month
), joined AS (
    SELECT months.*, income::DECIMAL(24, 7) AS earned, savings_deposits - transfers_to_checking AS saved
    FROM months JOIN monthly_true_income USING (account_id, year_month)
)
SELECT account_id, year_month, round(earned, 2)::DOUBLE AS income, spent::DOUBLE AS spend,
    round(earned - spent, 2)::DOUBLE AS net, debt::DOUBLE AS debt_payments,
    round(if(debt > 0, least(20, earned / debt), if(earned > 0, 10, 0))::DECIMAL(24, 12), 4)::DOUBLE AS dscr,
    round(if(earned > 0, greatest(-1, (earned - spent) / earned), -1)::DECIMAL(24, 12), 4)::DOUBLE AS savings_rate,
    (earned < spent)::INT AS overdraft, round(coalesce(COLUMNS('_ratio$'), 0)::DECIMAL(24, 12), 4)::DOUBLE,
    tx_count, round(mean_paid::DECIMAL(24, 8), 2)::DOUBLE AS avg_tx_amount, most_paid::DOUBLE AS max_tx_amount,
    round(saved, 2) AS savings_net, (saved < 0)::INT AS savings_drawdown
FROM joined
