-- uses: daily_totals
WITH compared AS (
    SELECT *, median(total_sales::DECIMAL(30, 3)) OVER (
        PARTITION BY client_id ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS typical
    FROM daily_totals
)
SELECT client_id, date, c.total_sales::DOUBLE AS total_sales, typical::DOUBLE AS typical_sales,
       if(c.total_sales < typical, 'low', 'high') AS direction
FROM compared c
WHERE place > 7 AND typical > 0 AND (c.total_sales * 3 < typical OR c.total_sales > typical * 3)
