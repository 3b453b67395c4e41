-- uses: tenant_registry_scan
SELECT client_id, client_id || '_bills' AS source_table, count(*) AS config_count
FROM tenant_registry_scan ANTI JOIN tenant_exclusions USING (client_id)
WHERE status = 'ok'
GROUP BY client_id
