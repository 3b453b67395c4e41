-- Exact sales of every tenant and date, numbered in date order.
-- uses: timed_bills
SELECT client_id, date, coalesce(sum(bill_total), 0)::DECIMAL(28, 2) AS total_sales,
       count(*) AS bill_rows, row_number() OVER (PARTITION BY client_id ORDER BY date) AS place
FROM timed_bills
WHERE date IS NOT NULL
GROUP BY client_id, date
