-- uses: merged_bills, staffing_plan
WITH replanned AS (WITH bills AS (FROM merged_bills) FROM {{staffing_plan}})
SELECT client_id, date, daypart, p.required_staff AS old_staff, r.required_staff AS new_staff,
       CASE WHEN p.predicted_bills IS NULL THEN 'added'
            WHEN r.predicted_bills IS NULL THEN 'dropped'
            WHEN old_staff IS NOT DISTINCT FROM new_staff THEN 'same'
            ELSE 'changed' END AS status
FROM staffing_plan p FULL JOIN replanned r USING (client_id, date, daypart)
