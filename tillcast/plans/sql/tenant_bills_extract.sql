-- uses: tenant_registry_scan
SELECT * RENAME (bill_created_by AS employee_id),
       rank() OVER (ORDER BY date_key NULLS FIRST) AS date_rank
FROM bills
WHERE client_id = '$tenant'
  AND client_id IN (SELECT client_id FROM tenant_registry_scan WHERE status = 'ok')
