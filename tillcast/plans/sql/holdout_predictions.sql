-- What every usable upload predicts for its tenant's held-out rows.
-- uses: checked_uploads, sales_training_set, demand_predictions, demand_training_set
SELECT client_id, task, upload_id, is_current, date, total_sales AS actual,
       intercept + list_dot_product(weights, features) AS predicted
FROM sales_training_set JOIN checked_uploads USING (client_id)
WHERE split = 'test' AND task = 'sales' AND usable
UNION ALL
SELECT client_id, 'demand', upload_id, is_current, date, total_bills, predicted_bills
FROM demand_training_set JOIN demand_predictions USING (client_id, daypart)
WHERE split = 'test' AND day_of_week = features[1]
