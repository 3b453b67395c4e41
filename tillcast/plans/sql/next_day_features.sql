-- uses: sales_origins
SELECT client_id, origin + 1 AS date, history_rows,
       (isodow(date) - 1)::INT AS day_of_week, month(date)::INT AS month,
       history[1] AS lag_1, history[7] AS lag_7, history[14] AS lag_14,
       list_avg(history[1:7]) AS rolling_mean_7, list_avg(history[1:14]) AS rolling_mean_14,
       list_avg(history[1:30]) AS rolling_mean_30, list_stddev_samp(history[1:7]) AS rolling_std_7
FROM sales_origins
WHERE is_latest
