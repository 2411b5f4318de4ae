SELECT movement_id, account_id, movement_date, description, -amount AS transfer_amount
FROM savings_movements
WHERE amount < 0
