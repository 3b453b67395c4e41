-- uses: model_store_audit, sales_training_set, demand_training_set
WITH trainable AS (
    SELECT client_id, 'sales' AS task, count(*) AS n
    FROM sales_training_set WHERE split = 'train' GROUP BY client_id
    UNION ALL
    SELECT client_id, 'demand', count(*)
    FROM demand_training_set WHERE split = 'train' GROUP BY client_id
)
SELECT client_id, task,
       CASE WHEN status = 'ok' AND new_dates < 7 THEN 'kept'
            WHEN n > 0 THEN 'retrained'
            ELSE 'skipped' END AS action,
       if(action = 'retrained', n, NULL) AS train_rows,
       action = 'retrained' OR status = 'ok' AS has_model
FROM model_store_audit LEFT JOIN trainable USING (client_id, task)
