-- uses: sales_forecast, staffing_plan
SELECT client_id, 'sales' AS task, date, NULL::VARCHAR AS daypart, predicted_sales AS predicted,
       NULL::BIGINT AS required_staff
FROM sales_forecast
UNION ALL
SELECT client_id, 'demand', date, daypart, predicted_bills, required_staff FROM staffing_plan
