-- uses: staffed_shifts, employee_shift_bills, staff_headcount
WITH workloads AS (
    SELECT client_id, daypart, count(*) AS shifts, sum(bills_per_employee) AS handled
    FROM employee_shift_bills
    GROUP BY ALL
)
SELECT client_id, date, daypart, total_bills, actual_staff,
       CASE WHEN handled > 0
                THEN least(greatest((total_bills * shifts + handled - 1) // handled, 1), max_staff)
            WHEN handled = 0 AND total_bills > 0 THEN max_staff
       END::BIGINT AS needed_staff,
       actual_staff - needed_staff AS staff_gap
FROM staffed_shifts
JOIN staff_headcount USING (client_id)
LEFT JOIN workloads USING (client_id, daypart)
