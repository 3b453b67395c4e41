-- uses: checked_uploads
SELECT client_id, task, upload_id, uploaded_at, intercept, terms, usable
FROM checked_uploads
WHERE is_current
