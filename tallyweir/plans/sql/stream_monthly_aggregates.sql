-- uses: monthly_aggregates
SELECT * FROM monthly_aggregates
