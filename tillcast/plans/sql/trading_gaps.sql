-- uses: daily_totals
SELECT a.client_id, a.date + 1 AS gap_start, b.date - 1 AS gap_end,
       (b.date - a.date - 1)::INT AS gap_days
FROM daily_totals a JOIN daily_totals b ON b.client_id = a.client_id AND b.place = a.place + 1
WHERE b.date > a.date + 1
