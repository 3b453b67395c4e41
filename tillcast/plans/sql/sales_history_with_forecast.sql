-- uses: coming_forecasts, daily_sales, tenant_selection
SELECT client_id, date, 'forecast' AS kind, horizon, predicted_sales AS total_sales
FROM coming_forecasts
UNION ALL
SELECT client_id, date, 'actual', NULL, total_sales
FROM daily_sales SEMI JOIN tenant_selection USING (client_id)
