-- The forecast from each selected tenant's last date.
-- uses: replayed_forecasts, tenant_selection
SELECT client_id, date, horizon, predicted_sales
FROM replayed_forecasts SEMI JOIN tenant_selection USING (client_id)
WHERE is_latest
