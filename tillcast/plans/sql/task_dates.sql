-- The dates that each task can learn from.
-- uses: daily_totals, daypart_demand
SELECT client_id, 'sales' AS task, date FROM daily_totals
UNION
SELECT client_id, 'demand', date FROM daypart_demand
