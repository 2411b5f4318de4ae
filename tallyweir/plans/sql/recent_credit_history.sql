-- uses: credit_months, monthly_credit_scores, monthly_aggregates
SELECT account_id, year_month, recency_rank, s.credit_score, credit_label, income, spend, dscr,
    100 * m.savings_rate AS savings_pct, overdraft_freq, expense_volatility, avg_3m_income, avg_3m_spend,
    monthly_income, monthly_spend, monthly_net
FROM credit_months m
JOIN monthly_credit_scores s USING (account_id, year_month)
JOIN monthly_aggregates USING (account_id, year_month)
WHERE recency_rank <= 12
