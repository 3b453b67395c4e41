-- uses: demand_training_set, staffed_shifts, operating_bills, employee_shift_bills
-- uses: demand_predictions
WITH earlier AS (
    SELECT DISTINCT client_id, date FROM demand_training_set WHERE split = 'train'
), productivity AS (
    SELECT client_id, daypart, sum(bills_per_employee) / count(*) AS avg_bills_per_staff
    FROM employee_shift_bills JOIN earlier USING (client_id, date)
    GROUP BY ALL
), headcount AS (
    SELECT client_id, count(DISTINCT employee_id) + bool_or(employee_id IS NULL)::INT AS max_staff
    FROM operating_bills JOIN earlier USING (client_id, date)
    GROUP BY ALL
)
SELECT client_id, date, daypart, total_bills, predicted_bills,
       CASE WHEN avg_bills_per_staff > 0
                THEN least(greatest(ceil(predicted_bills / avg_bills_per_staff), 1), max_staff)
            WHEN avg_bills_per_staff = 0 AND predicted_bills > 0 THEN max_staff
            WHEN avg_bills_per_staff = 0 AND predicted_bills < 0 THEN 1
       END::BIGINT AS required_staff,
       actual_staff, actual_staff - required_staff AS staff_gap
FROM staffed_shifts
ANTI JOIN earlier USING (client_id, date)
JOIN demand_predictions USING (client_id, day_of_week, daypart)
JOIN headcount USING (client_id)
LEFT JOIN productivity USING (client_id, daypart)
WHERE is_current
