-- uses: upload_metrics
SELECT upload_id, client_id, task, mae, is_current,
       row_number() OVER (PARTITION BY client_id, task ORDER BY round(mae, 4), upload_id DESC)::INT
           AS version_rank
FROM upload_metrics
