-- Every date from a tenant's 43rd on, with its totals after the warm-up so far, newest first.
-- uses: daily_totals
SELECT client_id, date AS origin, place - 29 AS history_rows,
       list_reverse(list(total_sales::DOUBLE) OVER (series ROWS 29 PRECEDING)) AS history,
       lead(date) OVER series IS NULL AS is_latest
FROM daily_totals
WHERE place > 29
WINDOW series AS (PARTITION BY client_id ORDER BY date)
QUALIFY place >= 43
