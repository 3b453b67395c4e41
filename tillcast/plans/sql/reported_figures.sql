-- The figures that the accuracy reports print, without their text.
-- uses: upload_metrics
SELECT client_id, task, unnest(range(1, 7))::INT AS line_no,
       unnest(['MAE', 'MSE', 'RMSE', 'R2', 'MAPE', 'Confidence Score']) AS label,
       unnest([mae, mse, rmse, r2, mape, confidence_score]) AS metric_value
FROM upload_metrics
WHERE is_current
