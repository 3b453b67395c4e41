-- uses: holdout_predictions
SELECT client_id, date, actual AS total_sales, predicted AS predicted_sales,
       actual - predicted AS residual
FROM holdout_predictions
WHERE task = 'sales' AND is_current
