-- uses: valid_rows
WITH aged AS (
    SELECT *, dense_rank() OVER (PARTITION BY account_id ORDER BY year_month DESC) AS age FROM valid_rows
), latest AS (
    SELECT account_id, year_month AS current_month, count(*) < 5 AS unreliable FROM aged WHERE age = 1 GROUP BY ALL
), steps AS (
    SELECT account_id, measure,
        count(*) FILTER (age > 1) OVER whole AS n_baseline, count(*) FILTER (age = 1) OVER whole AS n_current,
        count(*) FILTER (age > 1) OVER rising AS baseline_seen, count(*) FILTER (age = 1) OVER rising AS current_seen
    FROM aged UNPIVOT (x FOR measure IN (amount, debit, credit))
    WHERE age <= 7
    WINDOW whole AS (PARTITION BY account_id, measure), rising AS (PARTITION BY account_id, measure ORDER BY x)
), gaps AS (
    SELECT account_id, measure, n_baseline, n_current,
        max(abs(baseline_seen / n_baseline - current_seen / n_current)) AS ks_statistic
    FROM steps WHERE n_baseline > 0 AND n_current > 0 GROUP BY ALL
), tests AS (
    SELECT *, ks_statistic * sqrt(n_baseline * n_current / (n_baseline + n_current)) AS z,
        if(z < 0.1, 1, 2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * z * z) FOR k IN range(1, 100)])) AS p_value
    FROM gaps
)
SELECT account_id, measure, current_month, n_baseline, n_current, ks_statistic, p_value, p_value < 0.05 AS drifted,
    avg((p_value < 0.05)::INT) OVER (PARTITION BY account_id) >= 0.5 AS drift_warning, unreliable
FROM tests JOIN latest USING (account_id)
