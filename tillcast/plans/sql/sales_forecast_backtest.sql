-- uses: replayed_forecasts
SELECT client_id, horizon, count(*) AS forecasts,
       avg(actual_sales) AS mean_actual, avg(predicted_sales) AS mean_predicted,
       avg(abs(actual_sales - predicted_sales)) AS mae,
       sqrt(avg((actual_sales - predicted_sales) ^ 2)) AS rmse
FROM replayed_forecasts
WHERE actual_sales IS NOT NULL
GROUP BY client_id, horizon
