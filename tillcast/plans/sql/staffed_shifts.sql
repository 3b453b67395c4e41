-- Each shift's bills and known employees.
-- uses: operating_bills
SELECT client_id, date, daypart, day_of_week, count(bill_id) AS total_bills,
       count(DISTINCT employee_id) AS actual_staff
FROM operating_bills
GROUP BY ALL
