-- uses: tenant_selection
SELECT * RENAME (bill_created_by AS employee_id)
FROM bills
WHERE client_id IN (SELECT client_id FROM tenant_selection)
