-- uses: export_line_outcomes
SELECT line_id, left(file_name, -length('_bills.csv')) AS client_id,
       try_cast(field[1] AS BIGINT) AS bill_id, try_cast(field[2] AS DATE) AS business_day,
       try_cast(field[3] AS BIGINT) AS employee_id,
       try_cast(field[4] AS DECIMAL(18, 2)) AS bill_total, opened_at,
       try_cast(field[6] AS INT) AS date_key
FROM export_line_outcomes
WHERE outcome IN ('accepted', 'accepted_without_time')
