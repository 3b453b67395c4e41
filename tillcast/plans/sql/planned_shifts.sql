-- The staffing plan with the figures behind it.
-- uses: coming_shifts, demand_predictions, daypart_productivity, staff_headcount, tenant_selection
SELECT client_id, date, daypart, predicted_bills, avg_bills_per_staff, max_staff,
       CASE WHEN avg_bills_per_staff > 0
                THEN least(greatest(ceil(predicted_bills / avg_bills_per_staff), 1), max_staff)
            WHEN avg_bills_per_staff = 0 AND predicted_bills > 0 THEN max_staff
            WHEN avg_bills_per_staff = 0 AND predicted_bills < 0 THEN 1
       END::BIGINT AS required_staff
FROM coming_shifts
JOIN tenant_selection USING (client_id)
JOIN demand_predictions USING (client_id, day_of_week, daypart)
JOIN staff_headcount USING (client_id)
LEFT JOIN daypart_productivity USING (client_id, daypart)
WHERE is_current
