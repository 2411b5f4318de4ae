-- uses: category_summary
SELECT *, total_spend / nullif(sum(total_spend) OVER (PARTITION BY account_id), 0) AS spend_share
FROM (
    SELECT account_id, category,
        row_number() OVER (PARTITION BY account_id ORDER BY total_spend DESC, category)::INT AS spend_rank,
        tx_count, total_spend, avg_amount
    FROM category_summary QUALIFY spend_rank <= 10
)
