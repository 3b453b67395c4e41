-- uses: operating_bills
SELECT client_id, date, daypart, employee_id, count(DISTINCT bill_id) AS bills_per_employee
FROM operating_bills
WHERE employee_id IS NOT NULL
GROUP BY ALL
