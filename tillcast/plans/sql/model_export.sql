-- uses: model_publish, tenant_selection
SELECT * EXCLUDE (usable)
FROM model_publish SEMI JOIN tenant_selection USING (client_id)
WHERE usable
