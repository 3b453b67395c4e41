-- Features of every day from the days before it, partial windows included.
-- uses: daily_totals
SELECT client_id, date, place, d.total_sales::DOUBLE AS total_sales,
       (isodow(date) - 1)::INT AS day_of_week, month(date)::INT AS month,
       lag(d.total_sales, 1) OVER series::DOUBLE AS lag_1,
       lag(d.total_sales, 7) OVER series::DOUBLE AS lag_7,
       lag(d.total_sales, 14) OVER series::DOUBLE AS lag_14,
       avg(d.total_sales) OVER last_7 AS rolling_mean_7,
       avg(d.total_sales) OVER last_14 AS rolling_mean_14,
       avg(d.total_sales) OVER last_30 AS rolling_mean_30,
       list_stddev_samp(list(d.total_sales) OVER last_7) AS rolling_std_7
FROM daily_totals d
WINDOW series AS (PARTITION BY client_id ORDER BY date),
       last_7 AS (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       last_14 AS (series ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
       last_30 AS (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
