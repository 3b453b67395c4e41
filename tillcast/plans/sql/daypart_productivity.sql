-- uses: employee_shift_bills
SELECT client_id, daypart, count(*) AS employee_shifts,
       sum(bills_per_employee) / count(*) AS avg_bills_per_staff
FROM employee_shift_bills
GROUP BY ALL
