SELECT account_id, strftime(movement_date, '%Y-%m') AS year_month,
    round(sum(greatest(amount, 0)), 2) AS savings_deposits,
    round(sum(greatest(-amount, 0)), 2) AS transfers_to_checking,
    round(sum(amount), 2) AS net_savings, count(*) AS tx_count
FROM savings_movements
GROUP BY ALL
