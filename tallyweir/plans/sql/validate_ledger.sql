-- uses: ledger_checks
SELECT account_id, rule, count(*) AS rows_checked, count(*) FILTER (NOT passed) AS failures,
    min(entry_id) FILTER (NOT passed) AS first_entry_id
FROM ledger_checks UNPIVOT (passed FOR rule IN (date_in_range, description_filled, amount_finite, type_known))
GROUP BY ALL
UNION ALL
SELECT account_id, 'enough_rows', count(*), (count(*) < 10)::BIGINT, NULL FROM bank_transactions GROUP BY account_id
