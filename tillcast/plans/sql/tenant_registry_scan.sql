WITH documents AS (
    SELECT config_id,
           CASE WHEN NOT json_valid(config_json) THEN NULL
                WHEN json_type(config_json) = 'OBJECT' THEN config_json END AS document
    FROM tenant_configs
)
SELECT config_id,
       if(json_type(document, '$.clientID') = 'VARCHAR', document ->> '$.clientID', NULL)
           AS client_id,
       CASE WHEN document IS NULL THEN 'bad_document'
            WHEN client_id IS NULL THEN 'no_id'
            WHEN NOT regexp_full_match(client_id, '[A-Za-z0-9_]+') THEN 'unsafe_id'
            ELSE 'ok' END AS status
FROM documents
