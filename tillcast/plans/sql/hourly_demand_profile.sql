-- uses: timed_bills
WITH trading_days AS (
    SELECT client_id, day_of_week, count(DISTINCT date) AS dates FROM timed_bills GROUP BY ALL
)
SELECT client_id, day_of_week, hour, daypart, count(bill_id) AS total_bills,
       total_bills / dates AS avg_bills,
       row_number() OVER (
           PARTITION BY client_id, day_of_week, daypart ORDER BY total_bills DESC, hour) = 1
           AS is_peak
FROM timed_bills JOIN trading_days USING (client_id, day_of_week)
GROUP BY client_id, day_of_week, hour, daypart, dates
