-- uses: merged_bills, daily_totals
WITH rebuilt AS (WITH bills AS (FROM merged_bills) FROM {{daily_totals}})
SELECT client_id, date, d.total_sales AS old_sales, r.total_sales AS new_sales,
       CASE WHEN old_sales IS NULL THEN 'added'
            WHEN new_sales IS NULL THEN 'removed'
            WHEN old_sales = new_sales THEN 'same'
            ELSE 'changed' END AS status
FROM daily_totals d FULL JOIN rebuilt r USING (client_id, date)
