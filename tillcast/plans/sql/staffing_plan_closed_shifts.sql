-- uses: staffing_plan, daypart_demand
SELECT p.client_id, p.date, p.daypart, required_staff, max(d.date) AS last_open
FROM staffing_plan p
LEFT JOIN daypart_demand d
    ON d.client_id = p.client_id AND d.daypart = p.daypart AND isodow(d.date) = isodow(p.date)
WHERE required_staff > 0
GROUP BY ALL
HAVING count(*) FILTER (d.date >= p.date - 8 * 7) = 0
