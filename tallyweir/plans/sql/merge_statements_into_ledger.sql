-- uses: load_checking_statements
WITH stored AS (
    SELECT account_id, source_file, count(*) AS n, sum(coalesce(debit, 0)::DECIMAL(18, 2)) AS debit,
        sum(coalesce(credit, 0)::DECIMAL(18, 2)) AS credit
    FROM bank_transactions GROUP BY ALL
), arrived AS (
    SELECT account_id, source_file, count(*) AS n, sum(coalesce(debit, 0)::DECIMAL(18, 2)) AS debit,
        sum(coalesce(credit, 0)::DECIMAL(18, 2)) AS credit
    FROM load_checking_statements GROUP BY ALL
)
SELECT account_id, source_file,
    CASE WHEN s.n IS NULL THEN 'inserted' WHEN a.n IS NULL THEN 'kept' ELSE 'replaced' END AS action,
    coalesce(s.n, 0) AS rows_before, coalesce(a.n, s.n) AS rows_after,
    coalesce(a.debit, s.debit)::DOUBLE AS total_debit, coalesce(a.credit, s.credit)::DOUBLE AS total_credit
FROM stored s FULL JOIN arrived a USING (account_id, source_file)
