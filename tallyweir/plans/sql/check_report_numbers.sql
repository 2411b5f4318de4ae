WITH mentions AS (
    SELECT report_id, report_text, metric, expected, unnest(keywords) AS keyword
    FROM loan_reports, LATERAL (VALUES
        ('dscr', given_figures.dscr, ['dscr', 'debt service coverage', 'coverage ratio']),
        ('savings_rate', given_figures.savings_rate * 100, ['savings rate', 'saving rate']),
        ('avg_3m_income', given_figures.avg_3m_income, ['average income', '3-month.*income', 'avg.*income']),
        ('avg_3m_spend', given_figures.avg_3m_spend, ['average spend', '3-month.*spend', 'avg.*spend']),
        ('expense_volatility', given_figures.expense_volatility, ['expense volatility', 'spending volatility']),
        ('credit_score', given_figures.credit_score, ['credit score'])
    ) AS metrics(metric, expected, keywords)
    WHERE expected > 0
)
SELECT report_id, keyword, metric, expected,
    [n::DOUBLE FOR n IN regexp_extract_all(
        left(regexp_extract(report_text, '(?i)' || keyword || '((?s).*)', 1), 120), '\d+(?:\.\d+)?'
    ) IF n::DOUBLE >= 10][1] AS found,
    round(abs(found - expected) / expected, 12) > 0.15 AS misquoted
FROM mentions
WHERE found IS NOT NULL
