-- Every bill with its parsed open time; null where that is unreadable.
SELECT *, opened_at::DATE AS date, hour(opened_at)::INT AS hour,
       (isodow(opened_at) - 1)::INT AS day_of_week,
       CASE WHEN hour(opened_at) BETWEEN 6 AND 10 THEN 'Breakfast'
            WHEN hour(opened_at) BETWEEN 11 AND 15 THEN 'Lunch'
            WHEN hour(opened_at) BETWEEN 16 AND 23 THEN 'Dinner'
            ELSE 'Other' END AS daypart
FROM (
    SELECT * RENAME (bill_created_by AS employee_id),
        CASE WHEN regexp_full_match(bill_open_date_time,
                '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]'
                || '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?')
            AND year(try_cast(bill_open_date_time AS TIMESTAMP)) BETWEEN 1678 AND 2261
        THEN try_cast(bill_open_date_time AS TIMESTAMP) END AS opened_at
    FROM bills
)
