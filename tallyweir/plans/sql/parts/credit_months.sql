-- uses: monthly_credit_base, credit_rolling_features
-- The rolling measures lose their binary noise here, before they meet thresholds.
SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY year_month DESC)::INT AS recency_rank
FROM monthly_credit_base JOIN (
    SELECT account_id, year_month, round(COLUMNS(* EXCLUDE (account_id, year_month)), 11) FROM credit_rolling_features
) USING (account_id, year_month)
