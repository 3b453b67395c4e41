-- uses: demand_training_set
WITH train AS (
    SELECT client_id, features[1]::INT AS day_of_week, daypart, total_bills
    FROM demand_training_set WHERE split = 'train'
), cells AS (
    SELECT client_id, (cell // 3)::INT AS day_of_week,
           ['Breakfast', 'Lunch', 'Dinner'][1 + cell % 3] AS daypart
    FROM (SELECT client_id, unnest(range(21)) AS cell FROM train GROUP BY client_id)
), c AS (
    SELECT client_id, day_of_week, daypart, avg(total_bills) AS mean, count(*) AS n
    FROM train GROUP BY ALL
), d AS (
    SELECT client_id, daypart, avg(total_bills) AS mean, count(*) AS n FROM train GROUP BY ALL
), t AS (
    SELECT client_id, avg(total_bills) AS mean, count(*) AS n FROM train GROUP BY ALL
)
SELECT client_id, day_of_week, daypart, coalesce(c.mean, d.mean, t.mean) AS predicted_bills,
       CASE WHEN c.n > 0 THEN 'cell' WHEN d.n > 0 THEN 'daypart' ELSE 'tenant' END AS basis,
       coalesce(c.n, d.n, t.n) AS support
FROM cells
JOIN t USING (client_id)
LEFT JOIN d USING (client_id, daypart)
LEFT JOIN c USING (client_id, day_of_week, daypart)
