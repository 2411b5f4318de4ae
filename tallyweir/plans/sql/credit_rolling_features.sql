-- uses: monthly_credit_base
SELECT account_id, year_month, avg(income) OVER three AS avg_3m_income, avg(spend) OVER three AS avg_3m_spend,
    coalesce(stddev_samp(spend) OVER three, 0) AS expense_volatility,
    coalesce(stddev_samp(income) OVER three, 0) / if(avg_3m_income = 0, 1, avg_3m_income) AS income_stability,
    avg(overdraft) OVER six AS overdraft_freq, avg(savings_drawdown) OVER six AS savings_drawdown_freq,
    coalesce(avg(change::DECIMAL(18, 2)) OVER three, 0) AS spend_trend,
    if(avg_3m_spend = 0, 0, greatest(-6, least(24, saved / avg_3m_spend))) AS savings_buffer_ratio
FROM (
    SELECT *, spend - lag(spend) OVER history AS change, sum(savings_net::DECIMAL(18, 2)) OVER history AS saved
    FROM monthly_credit_base WINDOW history AS (PARTITION BY account_id ORDER BY year_month)
)
WINDOW three AS (PARTITION BY account_id ORDER BY year_month ROWS 2 PRECEDING),
    six AS (PARTITION BY account_id ORDER BY year_month ROWS 5 PRECEDING)
