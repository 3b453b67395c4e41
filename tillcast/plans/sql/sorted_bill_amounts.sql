-- All the amounts whose quantiles are estimated, in ascending order.
-- uses: timed_bills
SELECT client_id, daypart, list(bill_total::DOUBLE ORDER BY bill_total) AS amounts
FROM timed_bills
WHERE date IS NOT NULL AND bill_total IS NOT NULL
GROUP BY client_id, daypart
