-- Every export line with its fields and the first outcome that applies.
WITH split AS (
    SELECT *, string_split(raw_line, ',') AS field FROM bill_export_lines
), timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(field[5],
                '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]'
                || '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?')
            AND year(try_cast(field[5] AS TIMESTAMP)) BETWEEN 1678 AND 2261
        THEN try_cast(field[5] AS TIMESTAMP) END AS opened_at
    FROM split
)
SELECT *,
    CASE WHEN NOT regexp_full_match(file_name, '[A-Za-z0-9_]+_bills\.csv') THEN 'bad_file_name'
         WHEN coalesce(raw_line, '') = '' THEN 'blank'
         WHEN raw_line
             = 'bill_id,business_day,bill_created_by,bill_total,bill_open_date_time,date_key'
             THEN 'header'
         WHEN len(field) <> 6 THEN 'field_count'
         WHEN NOT regexp_full_match(field[1], '[0-9]{0,18}') THEN 'bad_bill_id'
         WHEN field[2] <> '' AND NOT coalesce(
                 regexp_full_match(field[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND year(try_cast(field[2] AS DATE)) BETWEEN 1678 AND 2261, false)
             THEN 'bad_business_day'
         WHEN NOT regexp_full_match(field[3], '[0-9]{0,18}') THEN 'bad_employee_id'
         WHEN NOT regexp_full_match(field[4], '(-?[0-9]{1,16}(\.[0-9]{1,2})?)?')
             THEN 'bad_bill_total'
         WHEN NOT regexp_full_match(field[6], '[0-9]{0,9}') THEN 'bad_date_key'
         WHEN opened_at IS NULL THEN 'accepted_without_time'
         ELSE 'accepted' END AS outcome
FROM timed
