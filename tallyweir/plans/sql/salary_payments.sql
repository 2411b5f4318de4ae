-- uses: attributed_credits
SELECT entry_id, account_id, payer AS employer, date_operation, year_month, credit::DOUBLE AS credit,
    row_number() OVER (PARTITION BY account_id ORDER BY date_operation DESC, entry_id DESC) AS recency_rank,
    sum(credit) OVER (PARTITION BY account_id, payer, year_month)::DOUBLE AS employer_month_total,
    (sum(credit) OVER account)::DOUBLE AS salary_total, count(*) OVER account AS salary_count,
    avg(credit) OVER account AS salary_mean
FROM attributed_credits
WHERE is_employer
WINDOW account AS (PARTITION BY account_id)
