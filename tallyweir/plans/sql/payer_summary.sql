-- uses: attributed_credits
SELECT *, if(total_credit > 50, total_credit, NULL)
    / sum(total_credit) FILTER (total_credit > 50) OVER (PARTITION BY account_id) AS income_share
FROM (
    SELECT account_id, payer, is_employer, sum(credit)::DOUBLE AS total_credit, count(*) AS payment_count,
        avg(credit) AS avg_credit, min(date_operation) AS first_date, max(date_operation) AS last_date
    FROM attributed_credits GROUP BY ALL
)
