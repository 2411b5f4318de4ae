-- uses: flagged_debits, category_debit_stats, similar_amount_history, flagged_monthly_rate, flagged_by_category
SELECT f.entry_id, f.account_id,
    row_number() OVER (PARTITION BY f.account_id ORDER BY f.debit DESC, f.entry_id)::INT AS case_rank,
    date_operation, f.category, f.debit, u.mean_debit AS category_mean, u.median_debit AS category_median,
    similar_count, rate_pct AS month_rate, c.mean_debit AS flagged_mean, f.debit / nullif(flagged_mean, 0) AS ratio,
    CASE WHEN round(ratio, 12) > 2 THEN 'HIGH' WHEN round(ratio, 12) <= 1.5 THEN 'LOW' ELSE 'MEDIUM' END AS suspicion,
    CASE suspicion WHEN 'HIGH' THEN 'FLAG_FOR_AUDIT' WHEN 'MEDIUM' THEN 'REVIEW' ELSE 'MONITOR' END AS action
FROM flagged_debits f
JOIN flagged_monthly_rate USING (account_id, year_month)
JOIN flagged_by_category c USING (account_id, category)
JOIN similar_amount_history s ON s.entry_id = f.entry_id AND match_rank = 1
LEFT JOIN category_debit_stats u ON u.account_id = f.account_id AND u.category = upper(f.category)
QUALIFY case_rank <= 10
