-- uses: timed_bills
SELECT client_id, bill_id, bill_open_date_time, opened_at, date, date::TIMESTAMP AS day_start,
       hour, day_of_week, daypart
FROM timed_bills
