-- uses: tenant_selection, task_dates
WITH jobs AS (
    SELECT client_id,
           unnest(['sales_training', 'sales_forecast', 'demand_training', 'staffing_plan']) AS job,
           unnest(['sales', 'sales', 'demand', 'demand']) AS task,
           unnest([37, 43, 8, 8]) AS needed_dates,
           unnest([1, 7, 1, 21]) AS result_rows
    FROM tenant_selection
)
SELECT client_id, job, if(count(date) >= needed_dates, 'done', 'skipped') AS status,
       count(date) AS observed_dates, max(date) AS last_date,
       if(status = 'done', result_rows, 0)::BIGINT AS output_rows
FROM jobs LEFT JOIN task_dates USING (client_id, task)
GROUP BY client_id, job, needed_dates, result_rows
