-- uses: credit_months, monthly_credit_scores
SELECT account_id, max(year_month) AS latest_month, arg_max(credit_score, year_month) AS credit_score,
    arg_max(credit_label, year_month) AS credit_label,
    avg(avg_3m_income) FILTER (recency_rank <= 3) AS avg_income,
    avg(avg_3m_spend) FILTER (recency_rank <= 3) AS avg_spend, avg_income - avg_spend AS avg_net,
    avg(avg_3m_income) FILTER (recency_rank <= 6) AS avg_income_6m,
    if(round(avg_net, 8) >= 0, 'SURPLUS', 'DEFICIT') AS standing
FROM credit_months JOIN monthly_credit_scores USING (account_id, year_month)
GROUP BY account_id
