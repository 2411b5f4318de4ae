SELECT movement_id, account_id, movement_date, short_label, tx_type, amount,
    round(sum(amount) OVER (PARTITION BY account_id ORDER BY movement_date, movement_id), 2) AS running_balance,
    row_number() OVER (PARTITION BY account_id, tx_type ORDER BY movement_date DESC, movement_id DESC) AS recency_rank
FROM savings_movements
