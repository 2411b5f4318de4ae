WITH loads AS (
    SELECT *, year(make_timestamp(epoch_us(loaded_at)))::INT AS own_year FROM bank_transactions
)
SELECT load_year, bool_or(own_year < load_year) AS existed_before,
    count(*) FILTER (own_year = load_year) AS batch_rows, count(*) AS table_rows,
    count(DISTINCT account_id) AS table_accounts, sum(coalesce(debit, 0)::DECIMAL(18, 2))::DOUBLE AS table_debit
FROM (SELECT DISTINCT own_year AS load_year FROM loads) JOIN loads ON own_year <= load_year
GROUP BY load_year
