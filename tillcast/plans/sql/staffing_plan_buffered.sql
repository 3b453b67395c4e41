-- uses: planned_shifts
WITH needs AS (
    SELECT *,
           CASE WHEN required_staff IS NULL THEN NULL
                WHEN avg_bills_per_staff > 0 THEN ceil(predicted_bills / avg_bills_per_staff * 1.1)
                WHEN predicted_bills > 0 THEN 'infinity'::DOUBLE
                ELSE 1 END AS need
    FROM planned_shifts
)
SELECT client_id, date, daypart, required_staff,
       if(need IS NULL, NULL, least(greatest(need, 1), max_staff))::BIGINT AS buffered_staff,
       need > max_staff AS over_headcount
FROM needs
