-- uses: tenant_selection, task_features, model_publish, task_dates
WITH wanted AS (
    SELECT client_id, unnest(['sales', 'demand']) AS task FROM tenant_selection
)
SELECT w.client_id, w.task, upload_id,
       CASE WHEN upload_id IS NULL THEN 'missing'
            WHEN usable THEN 'ok'
            WHEN isfinite(intercept) AND len(terms) = len(list_filter(terms,
                    lambda t: isfinite(t.weight) AND list_contains(feature_names, t.feature)))
                THEN 'wrong_task'
            ELSE 'broken' END AS status,
       (SELECT count(*) FROM task_dates d
        WHERE d.client_id = w.client_id AND d.task = w.task
          AND coalesce(d.date > m.uploaded_at::DATE, true)) AS new_dates
FROM wanted w
JOIN task_features other ON other.task = if(w.task = 'sales', 'demand', 'sales')
LEFT JOIN model_publish m ON m.client_id = w.client_id AND m.task = w.task
