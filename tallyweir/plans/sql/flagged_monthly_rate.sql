-- uses: clean_transactions
SELECT account_id, year_month, count(*) AS debit_count, count(on_sheet) AS flagged_count,
    flagged_count > 0 AS has_flags, round_even(1000 * flagged_count / debit_count, 0) / 10 AS rate_pct,
    CASE WHEN rate_pct > 15 THEN 'high' WHEN rate_pct > 5 THEN 'raised' ELSE 'normal' END AS band
FROM clean_transactions
LEFT JOIN (SELECT DISTINCT account_id, tx_id, true AS on_sheet FROM anomaly_labels) USING (account_id, tx_id)
WHERE tx_type = 'DEBIT'
GROUP BY account_id, year_month
