-- uses: unified_monthly, savings_monthly
WITH savers AS (
    SELECT account_id, round(sum(net_savings), 2) AS balance, avg(net_savings) AS pace FROM savings_monthly GROUP BY ALL
)
SELECT account_id, count(*) AS month_count, avg(income_checking) AS avg_income_checking, avg(total_spend) AS avg_spend,
    avg(savings_deposits) AS avg_deposits, avg(transfers_to_checking) AS avg_transfers,
    avg(savings_rate_pct) AS avg_savings_rate_pct, avg(total_net) AS avg_net,
    avg(100 * income_checking / if(total_spend = 0, 1, total_spend)) AS checking_cover_pct,
    coalesce(balance, 0) AS savings_balance, coalesce(balance + 18 * pace, 0) AS projected_balance
FROM unified_monthly LEFT JOIN savers USING (account_id)
GROUP BY account_id, balance, pace
