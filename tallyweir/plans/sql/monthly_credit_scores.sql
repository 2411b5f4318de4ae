-- uses: credit_months
WITH scores AS (
    SELECT account_id, year_month, greatest(0, least(100, 50
        + CASE WHEN dscr >= 3 THEN 20 WHEN dscr >= 1.5 THEN 10 WHEN dscr < 1 THEN -15 ELSE 0 END
        + CASE WHEN savings_rate >= 0.1 THEN 15 WHEN savings_rate >= 0 THEN 5 WHEN savings_rate < -0.3 THEN -15
            ELSE -5 END
        + CASE WHEN overdraft_freq = 0 THEN 10 WHEN overdraft_freq <= 0.3 THEN -5 ELSE -15 END
        + CASE WHEN expense_volatility < 300 THEN 5 WHEN expense_volatility > 900 THEN -8 ELSE 0 END
        + CASE WHEN income_stability < 0.3 THEN 5 WHEN income_stability > 1 THEN -8 ELSE 0 END
        + if(cash_ratio > 0.3, -5, 0) + if(transfer_ratio > 0.2, -5, 0)
        + CASE WHEN savings_drawdown_freq = 0 THEN 8 WHEN savings_drawdown_freq <= 0.2 THEN 3
            WHEN savings_drawdown_freq > 0.5 THEN -10 ELSE 0 END
        + CASE WHEN savings_buffer_ratio >= 3 THEN 7 WHEN savings_buffer_ratio >= 1 THEN 3
            WHEN savings_buffer_ratio < 0 THEN -8 ELSE 0 END)) AS credit_score
    FROM credit_months
), cuts AS (
    SELECT account_id, round(quantile_cont(credit_score, 0.33), 2) AS low_cut,
        round(quantile_cont(credit_score, 0.66), 2) AS high_cut
    FROM scores GROUP BY ALL
)
SELECT *, CASE WHEN credit_score >= high_cut THEN 'LOW_RISK' WHEN credit_score >= low_cut THEN 'MEDIUM_RISK'
    ELSE 'HIGH_RISK' END AS credit_label
FROM scores JOIN cuts USING (account_id)
