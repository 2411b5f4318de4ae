-- uses: credit_months
WITH tests AS (
    SELECT *, ['dscr', 'savings_rate', 'overdraft_freq', 'expense_volatility', 'income_stability', 'spend_trend',
            'cash_ratio', 'transfer_ratio'] AS signal,
        [dscr >= 1.5, savings_rate >= 0.1, overdraft_freq = 0, expense_volatility < 300, income_stability < 0.3,
            spend_trend <= 0, cash_ratio < 0.15, transfer_ratio < 0.2] AS passed
    FROM credit_months
)
SELECT account_id, year_month, [signal[i] FOR i IN range(1, 8) IF passed[i]] AS positive_signals,
    [signal[i] FOR i IN range(1, 9) IF NOT passed[i]] AS risk_signals,
    len(positive_signals)::INT AS n_positive, len(risk_signals)::INT AS n_risk,
    CASE WHEN spend_trend > 50 THEN 'increasing' WHEN spend_trend < -50 THEN 'decreasing' ELSE 'stable' END
        AS spend_direction
FROM tests
