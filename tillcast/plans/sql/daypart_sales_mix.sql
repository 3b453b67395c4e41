-- uses: timed_bills
SELECT client_id, daypart, count(bill_id) AS total_bills,
       coalesce(sum(bill_total), 0)::DECIMAL(28, 2) AS total_sales,
       avg(bill_total) AS avg_bill_total,
       total_sales::DOUBLE / nullif(sum(total_sales) OVER (PARTITION BY client_id), 0)::DOUBLE
           AS sales_share
FROM timed_bills
WHERE date IS NOT NULL
GROUP BY client_id, daypart
