-- uses: timed_bills
SELECT client_id, count(*) AS bill_rows,
       count(*) - count(bill_open_date_time) AS missing_time,
       count(bill_open_date_time) - count(opened_at) AS unreadable_time,
       count(*) FILTER (hour < 6) AS off_hours,
       count(*) - count(bill_id) AS missing_bill_id,
       count(*) - count(employee_id) AS missing_employee,
       count(*) - count(bill_total) AS missing_total,
       count(*) FILTER (bill_total < 0) AS negative_total,
       count(*) - count(DISTINCT b) AS repeated_rows
FROM timed_bills b
GROUP BY client_id
