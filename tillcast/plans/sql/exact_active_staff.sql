-- The distinct counts that the sketches estimate: per month, per year and over all history.
-- uses: operating_bills
SELECT client_id, period, count(*) AS bill_rows,
       count(DISTINCT employee_id) AS employees, count(DISTINCT bill_id) AS bills
FROM (
    SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period
    FROM operating_bills
)
GROUP BY client_id, period
