-- uses: timed_bills
SELECT client_id, bill_id, count(*) AS copies, count(DISTINCT b) AS versions,
       count(DISTINCT employee_id) AS employees, count(DISTINCT date) AS open_dates,
       coalesce(sum(bill_total) FILTER (date IS NOT NULL), 0)::DECIMAL(28, 2) AS counted_total
FROM timed_bills b
WHERE bill_id IS NOT NULL
GROUP BY client_id, bill_id
HAVING count(*) > 1
