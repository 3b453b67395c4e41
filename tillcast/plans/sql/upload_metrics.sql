-- The six standard figures of every usable upload.
-- uses: holdout_predictions
SELECT client_id, task, upload_id, is_current, count(*) AS test_rows,
       avg(abs(actual - predicted)) AS mae,
       avg((actual - predicted) ^ 2) AS mse,
       sqrt(mse) AS rmse,
       CASE WHEN count(*) = 1 THEN NULL
            WHEN min(actual) = max(actual) THEN (mse = 0)::DOUBLE
            ELSE 1 - mse / var_pop(actual) END AS r2,
       avg(abs(actual - predicted) / greatest(abs(actual), 2.0 ^ (-52))) AS mape,
       r2 AS confidence_score
FROM holdout_predictions
GROUP BY client_id, task, upload_id, is_current
