-- uses: merged_bills, issued_predictions
WITH days AS (
    WITH bills AS (FROM merged_bills) FROM {{daily_totals}}
), shifts AS (
    WITH bills AS (FROM merged_bills) FROM {{daypart_demand}}
), judged AS (
    SELECT p.client_id, task, p.date, p.daypart,
           (dense_rank() OVER (PARTITION BY p.client_id, task ORDER BY p.date))::INT AS horizon,
           predicted,
           if(task = 'sales', d.total_sales::DOUBLE, s.total_bills::DOUBLE) AS actual,
           CASE WHEN last_date IS NULL OR last_date <= p.date THEN 'open'
                WHEN actual IS NULL THEN 'no_trade' ELSE 'scored' END AS status
    FROM issued_predictions p
    LEFT JOIN days d ON (d.client_id, d.date) = (p.client_id, p.date)
    LEFT JOIN shifts s ON s.client_id = p.client_id AND s.date = p.date AND s.daypart = p.daypart
    LEFT JOIN (SELECT client_id, max(date) AS last_date FROM days GROUP BY client_id) l
        ON l.client_id = p.client_id
)
SELECT *, CASE WHEN status = 'scored' THEN actual - predicted END AS residual,
       avg(abs(residual)) OVER (PARTITION BY client_id, task) AS mae
FROM judged
