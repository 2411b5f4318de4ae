-- uses: forecast_features
SELECT account_id, count(*)::INT AS test_months, avg(abs(spend - spend_lag1)) AS mae,
    sqrt(avg(pow(spend - spend_lag1, 2))) AS rmse,
    if(min(spend) = max(spend), NULL, 1 - avg(pow(spend - spend_lag1, 2)) / var_pop(spend)) AS r2,
    100 * avg(abs(spend - spend_lag1) / if(spend = 0, 1, spend)) AS mape
FROM forecast_features
WHERE is_test
GROUP BY account_id
