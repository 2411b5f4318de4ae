-- uses: valid_rows
SELECT *,
    left(md5(date_operation || ' 00:00:00|' || left(description, 60) || printf('|%.2f', abs(amount))), 12) AS tx_id
FROM (
    SELECT entry_id, account_id, date_operation, year_month,
        regexp_replace(regexp_replace(description, '<WS>*\|<WS>*', ' ', 'g'), '^<WS>+|<WS>+$', '', 'g') AS description,
        tx_type, coalesce(debit, 0)::DOUBLE AS debit, coalesce(credit, 0)::DOUBLE AS credit,
        coalesce(if(tx_type = 'CREDIT', credit, -debit), 0)::DOUBLE AS amount
    FROM valid_rows
    WHERE tx_type IN ('DEBIT', 'CREDIT') AND description NOT ILIKE '%RECAPITULATIF%'
)
