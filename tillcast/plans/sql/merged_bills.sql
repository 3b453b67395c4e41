-- The bills after all changes, with the columns of the source.
WITH changes AS (
    SELECT DISTINCT * FROM bill_changes
), winners AS (
    SELECT * FROM changes
    WHERE bill_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY client_id, bill_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM bills ANTI JOIN winners USING (client_id, bill_id)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, change_type) FROM winners WHERE change_type <> 'delete'
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, change_type)
FROM changes WHERE bill_id IS NULL AND change_type = 'insert'
