-- uses: sales_forecast, staffing_plan
WITH planned AS (
    SELECT client_id, date, sum(predicted_bills) AS predicted_bills,
           sum(required_staff)::BIGINT AS staff_shifts
    FROM staffing_plan
    GROUP BY client_id, date
)
SELECT client_id, date, predicted_sales, predicted_bills, staff_shifts,
       predicted_sales / staff_shifts AS sales_per_staff_shift
FROM sales_forecast FULL JOIN planned USING (client_id, date)
