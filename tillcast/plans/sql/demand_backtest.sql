-- uses: daypart_demand
WITH scored AS (
    SELECT client_id, daypart, total_bills AS actual,
           avg(total_bills) OVER (
               PARTITION BY client_id, day_of_week, daypart ORDER BY date
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS predicted
    FROM daypart_demand
)
SELECT client_id, daypart, count(*) AS scored_rows,
       avg(actual) AS mean_actual, avg(predicted) AS mean_predicted,
       avg(abs(actual - predicted)) AS mae, sqrt(avg((actual - predicted) ^ 2)) AS rmse
FROM scored
WHERE predicted IS NOT NULL
GROUP BY client_id, daypart
