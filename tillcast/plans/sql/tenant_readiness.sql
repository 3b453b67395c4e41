-- uses: tenant_registry_scan, tenant_selection, timed_bills
WITH registered AS (SELECT client_id FROM tenant_registry_scan WHERE status = 'ok')
SELECT client_id,
       CASE WHEN client_id IN (SELECT client_id FROM tenant_selection) THEN 'selected'
            WHEN client_id IN (SELECT client_id FROM registered) THEN 'excluded'
            ELSE 'unregistered' END AS standing,
       count(DISTINCT date) AS sales_dates,
       count(DISTINCT date) FILTER (daypart <> 'Other') AS demand_dates,
       min(date) AS first_date, max(date) AS last_date,
       sales_dates >= 37 AS can_train_sales, sales_dates >= 43 AS can_forecast_sales,
       demand_dates >= 8 AS can_train_demand
FROM (SELECT client_id FROM registered UNION SELECT client_id FROM bills)
LEFT JOIN timed_bills USING (client_id)
GROUP BY client_id
