-- uses: planned_shifts, operating_bills, daypart_vocabularies
WITH recent_bills AS (
    SELECT client_id, bill_id, employee_id AS bill_created_by, bill_open_date_time
    FROM operating_bills JOIN daypart_vocabularies USING (client_id)
    WHERE date > last_date - 90
), replanned AS (WITH bills AS (FROM recent_bills) FROM {{planned_shifts}})
SELECT client_id, date, daypart, p.max_staff, p.required_staff,
       r.max_staff AS recent_max_staff, r.required_staff AS recent_required_staff
FROM planned_shifts p JOIN replanned r USING (client_id, date, daypart)
