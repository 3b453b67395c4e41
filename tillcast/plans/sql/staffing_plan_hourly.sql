-- uses: staffing_plan, hourly_demand_profile
WITH planned_hours AS (
    SELECT *, isodow(date) - 1 AS day_of_week,
           unnest(CASE daypart WHEN 'Breakfast' THEN range(6, 11) WHEN 'Lunch' THEN range(11, 16)
                               ELSE range(16, 24) END)::INTEGER AS hour
    FROM staffing_plan
), all_days AS (
    SELECT client_id, hour, sum(total_bills) AS all_bills FROM hourly_demand_profile GROUP BY ALL
), weighted AS (
    SELECT p.*, CASE WHEN sum(total_bills) OVER shift > 0 THEN total_bills
                     WHEN sum(all_bills) OVER shift > 0 THEN all_bills ELSE 1 END AS weight
    FROM planned_hours p
    LEFT JOIN hourly_demand_profile USING (client_id, day_of_week, hour)
    LEFT JOIN all_days USING (client_id, hour)
    WINDOW shift AS (PARTITION BY client_id, date, p.daypart)
)
SELECT client_id, date, daypart, hour,
       predicted_bills * weight / sum(weight) OVER shift AS predicted_bills,
       ceil(required_staff * weight / max(weight) OVER shift)::BIGINT AS required_staff
FROM weighted
WHERE weight > 0
WINDOW shift AS (PARTITION BY client_id, date, daypart)
