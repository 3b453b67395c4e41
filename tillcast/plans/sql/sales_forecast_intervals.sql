-- uses: coming_forecasts, replayed_forecasts
WITH errors AS (
    SELECT client_id, horizon, count(actual_sales) AS past_errors,
           quantile_cont(actual_sales - predicted_sales, [0.1, 0.9]) AS offsets
    FROM replayed_forecasts
    GROUP BY client_id, horizon
)
SELECT client_id, date, horizon, predicted_sales, past_errors,
       if(past_errors >= 20, predicted_sales + offsets[1], NULL) AS lower_sales,
       if(past_errors >= 20, predicted_sales + offsets[2], NULL) AS upper_sales
FROM coming_forecasts JOIN errors USING (client_id, horizon)
