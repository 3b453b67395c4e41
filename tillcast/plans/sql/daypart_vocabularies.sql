-- The dayparts that each tenant serves, and its last demand date.
-- uses: operating_bills
SELECT client_id, list_sort(list(DISTINCT daypart)) AS vocabulary, max(date) AS last_date
FROM operating_bills
GROUP BY client_id
