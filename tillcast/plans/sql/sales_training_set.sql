-- uses: sales_features
SELECT client_id, date,
       [day_of_week, month, lag_1, lag_7, lag_14,
        rolling_mean_7, rolling_mean_14, rolling_mean_30, rolling_std_7]::DOUBLE[] AS features,
       total_sales,
       if(row_number() OVER (PARTITION BY client_id ORDER BY date DESC) <= 7, 'test', 'train')
           AS split
FROM sales_features
WHERE rolling_mean_30 IS NOT NULL
