-- uses: account_snapshot
SELECT DISTINCT message_id, account_id, monthly_cost, avg_income, avg_net, avg_net - monthly_cost AS net_after_cost,
    monthly_cost / nullif(avg_income, 0) AS cost_ratio,
    CASE WHEN avg_net IS NULL THEN 'NO DATA' WHEN net_after_cost > 0 AND cost_ratio < 0.35 THEN 'AFFORDABLE'
        WHEN net_after_cost > 0 THEN 'TIGHT' ELSE 'NOT AFFORDABLE' END AS verdict
FROM advisor_messages LEFT JOIN account_snapshot USING (account_id)
WHERE speaker = 'user' AND monthly_cost IS NOT NULL
