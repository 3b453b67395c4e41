-- The seven-day forecast from every origin, with the actual sales where there are any.
-- uses: sales_origins, checked_uploads, daily_sales
WITH RECURSIVE steps AS (
    SELECT client_id, origin, is_latest, intercept, weights, 0 AS horizon, history
    FROM sales_origins JOIN checked_uploads USING (client_id)
    WHERE task = 'sales' AND is_current AND usable
    UNION ALL
    SELECT client_id, origin, is_latest, intercept, weights, horizon + 1,
           list_prepend(intercept + list_dot_product(weights, [
               isodow(origin + horizon + 1) - 1, month(origin + horizon + 1),
               history[1], history[7], history[14],
               list_avg(history[1:7]), list_avg(history[1:14]), list_avg(history[1:30]),
               list_stddev_samp(history[1:7])]), history)
    FROM steps
    WHERE horizon < 7
)
SELECT s.client_id, is_latest, horizon, origin + horizon AS date, history[1] AS predicted_sales,
       total_sales AS actual_sales
FROM steps s LEFT JOIN daily_sales d ON d.client_id = s.client_id AND d.date = origin + horizon
WHERE horizon > 0
