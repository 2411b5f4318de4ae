-- uses: clean_transactions
WITH sizes AS (
    SELECT account_id, x, min(x) OVER (PARTITION BY account_id) AS lo, max(x) OVER (PARTITION BY account_id) AS hi
    FROM (SELECT account_id, round(abs(amount) * 100)::BIGINT AS x FROM clean_transactions)
), bins AS (
    SELECT *, CASE WHEN hi = lo THEN 1 WHEN x = hi THEN 40 ELSE 40 * (x - lo) // (hi - lo) + 1 END::INT AS bin_no
    FROM sizes
)
SELECT account_id, bin_no, (lo + (bin_no - 1) * (hi - lo) / 40) / 100 AS bin_low,
    (lo + bin_no * (hi - lo) / 40) / 100 AS bin_high, count(*) AS tx_count
FROM bins
GROUP BY account_id, bin_no, lo, hi
