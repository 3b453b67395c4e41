-- uses: timed_bills
WITH by_calendar AS (
    SELECT client_id, date, sum(bill_total) AS opened,
           count(*) FILTER (business_day <> date) AS shifted
    FROM timed_bills WHERE date IS NOT NULL GROUP BY ALL
), by_business_day AS (
    SELECT client_id, business_day AS date, sum(bill_total) AS booked
    FROM bills WHERE business_day IS NOT NULL GROUP BY ALL
)
SELECT client_id, date, coalesce(opened, 0)::DECIMAL(28, 2) AS calendar_sales,
       coalesce(booked, 0)::DECIMAL(28, 2) AS business_sales,
       (calendar_sales - business_sales)::DECIMAL(28, 2) AS difference,
       coalesce(shifted, 0) AS shifted_bills
FROM by_calendar FULL JOIN by_business_day USING (client_id, date)
