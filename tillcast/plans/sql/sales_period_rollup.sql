-- uses: daily_totals
WITH periods AS (
    SELECT *, 'week' AS period_type, date_trunc('week', date)::DATE AS period_start
    FROM daily_totals
    UNION ALL
    SELECT *, 'month', date_trunc('month', date)::DATE FROM daily_totals
)
SELECT client_id, period_type, period_start, count(*) AS trading_days,
       sum(p.total_sales)::DECIMAL(28, 2) AS total_sales, max(p.total_sales) AS best_day_sales
FROM periods p
GROUP BY period_type, period_start, ROLLUP (client_id)
