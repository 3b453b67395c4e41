-- uses: operating_bills
SELECT client_id, count(DISTINCT employee_id) AS known_employees,
       known_employees + bool_or(employee_id IS NULL)::INT AS max_staff
FROM operating_bills
GROUP BY client_id
