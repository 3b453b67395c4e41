-- uses: operating_bills
SELECT client_id, date, daypart, count(bill_id) AS total_bills, day_of_week
FROM operating_bills
GROUP BY ALL
