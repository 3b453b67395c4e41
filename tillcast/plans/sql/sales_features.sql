-- uses: daily_totals
SELECT client_id, date, d.total_sales::DOUBLE AS total_sales,
       (isodow(date) - 1)::INT AS day_of_week, month(date)::INT AS month,
       day(date)::INT AS day_of_month, week(date)::INT AS week_of_year,
       lag(d.total_sales, 1) OVER series::DOUBLE AS lag_1,
       lag(d.total_sales, 7) OVER series::DOUBLE AS lag_7,
       if(count(*) OVER last_7 = 7, avg(d.total_sales) OVER last_7, NULL) AS rolling_mean_7,
       if(count(*) OVER last_7 = 7, list_stddev_samp(list(d.total_sales) OVER last_7), NULL)
           AS rolling_std_7,
       lag(d.total_sales, 14) OVER series::DOUBLE AS lag_14,
       if(count(*) OVER last_14 = 14, avg(d.total_sales) OVER last_14, NULL) AS rolling_mean_14,
       if(count(*) OVER last_30 = 30, avg(d.total_sales) OVER last_30, NULL) AS rolling_mean_30
FROM daily_totals d
WINDOW series AS (PARTITION BY client_id ORDER BY date),
       last_7 AS (series ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       last_14 AS (series ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
       last_30 AS (series ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
