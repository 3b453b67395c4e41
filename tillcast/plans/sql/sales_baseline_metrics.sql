-- uses: past_only_features, sales_training_set
WITH scored AS (
    SELECT client_id, f.total_sales AS actual,
           unnest(['previous_day', 'previous_week', 'trailing_mean']) AS baseline,
           unnest([lag_1, lag_7, rolling_mean_7]) AS predicted
    FROM past_only_features f JOIN sales_training_set USING (client_id, date)
    WHERE split = 'test'
)
SELECT client_id, baseline, count(*) AS test_rows,
       avg(abs(actual - predicted)) AS mae,
       avg((actual - predicted) ^ 2) AS mse,
       sqrt(mse) AS rmse,
       CASE WHEN count(*) = 1 THEN NULL
            WHEN min(actual) = max(actual) THEN (mse = 0)::DOUBLE
            ELSE 1 - mse / var_pop(actual) END AS r2,
       avg(abs(actual - predicted) / greatest(abs(actual), 2.0 ^ (-52))) AS mape
FROM scored
GROUP BY client_id, baseline
