-- uses: credit_months, monthly_credit_scores
SELECT account_id, max(year_month) FILTER (recency_rank = 2) AS shown_month,
    max(credit_score) FILTER (recency_rank = 2) AS shown_score,
    max(credit_label) FILTER (recency_rank = 2) AS shown_label,
    CASE WHEN shown_score >= 60 THEN 'HEALTHY' WHEN shown_score >= 35 THEN 'MODERATE'
        WHEN shown_score >= 0 THEN 'HIGH_RISK' END AS verdict,
    shown_score - max(credit_score) FILTER (recency_rank = 3) AS score_delta, count(*) AS month_count,
    count(*) FILTER (credit_label = 'LOW_RISK') AS low_risk_months,
    count(*) FILTER (credit_label = 'HIGH_RISK') AS high_risk_months,
    max(credit_score) AS best_score, 100 * avg(overdraft) AS overdraft_pct, avg(dscr) FILTER (dscr < 20) AS avg_dscr,
    avg(savings_rate) FILTER (savings_rate > -1) AS avg_savings_rate,
    avg(savings_rate) FILTER (savings_rate > 0) AS avg_positive_savings_rate
FROM credit_months JOIN monthly_credit_scores USING (account_id, year_month)
GROUP BY account_id
