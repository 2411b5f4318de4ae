-- uses: forecast_features, category_month_spend
WITH candidates AS (
    SELECT is_test, spend, feature, x
    FROM (
        UNPIVOT (SELECT is_test, COLUMNS(* EXCLUDE (account_id, year_month, is_test))::DOUBLE FROM forecast_features)
        ON COLUMNS(* EXCLUDE (is_test, spend)) INTO NAME feature VALUE x
    )
    UNION ALL
    SELECT is_test, f.spend, category || '_lag1', previous_spend
    FROM category_month_spend LEFT JOIN forecast_features f USING (account_id, year_month)
), fits AS (
    SELECT feature, count(*) FILTER (NOT is_test) AS n, pow(corr(x, spend) FILTER (NOT is_test), 2) AS r2
    FROM candidates GROUP BY feature
)
SELECT feature,
    CASE WHEN n < 3 OR r2 IS NULL OR isnan(r2) THEN 0 WHEN r2 >= 1 THEN 'inf'::DOUBLE ELSE r2 * (n - 2) / (1 - r2) END
        AS f_score,
    row_number() OVER (ORDER BY round(ln(1 + f_score), 10) DESC, feature)::INT AS feature_rank,
    feature_rank <= least(10, greatest(5, n // 2)) AS selected
FROM fits
