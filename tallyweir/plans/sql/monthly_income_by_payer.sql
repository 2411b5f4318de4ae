-- uses: attributed_credits
SELECT account_id, year_month, payer, sum(credit)::DOUBLE AS total_credit, count(*) AS payment_count
FROM attributed_credits
GROUP BY ALL
