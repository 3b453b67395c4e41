-- uses: coming_forecasts
SELECT client_id, date, predicted_sales FROM coming_forecasts
