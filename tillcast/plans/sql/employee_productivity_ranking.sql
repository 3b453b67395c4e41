-- uses: employee_shift_bills, daypart_productivity
SELECT client_id, daypart, employee_id, count(*) AS shifts,
       sum(bills_per_employee) / count(*) AS avg_bills,
       avg_bills / nullif(avg_bills_per_staff, 0) AS relative_productivity,
       rank() OVER (PARTITION BY client_id, daypart ORDER BY avg_bills DESC)::INT
           AS productivity_rank
FROM employee_shift_bills JOIN daypart_productivity USING (client_id, daypart)
GROUP BY client_id, daypart, employee_id, avg_bills_per_staff
