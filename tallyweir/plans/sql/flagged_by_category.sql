-- uses: flagged_debits
SELECT account_id, category, count(*) AS flagged_count, round(sum(debit), 2) AS total_debit, avg(debit) AS mean_debit,
    max(debit) AS max_debit,
    row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, category)::INT AS count_rank
FROM flagged_debits
GROUP BY account_id, category
