-- uses: upload_metrics
SELECT * EXCLUDE (task, upload_id, is_current)
FROM upload_metrics
WHERE task = 'demand' AND is_current
