-- uses: daily_totals
SELECT client_id, date, total_sales::DOUBLE AS total_sales,
       (isodow(date) - 1)::INT AS day_of_week, month(date)::INT AS month,
       day(date)::INT AS day_of_month, week(date)::INT AS week_of_year
FROM daily_totals
