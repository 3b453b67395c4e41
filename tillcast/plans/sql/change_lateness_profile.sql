WITH bills AS (SELECT DISTINCT * FROM bill_changes)
SELECT client_id, (changed_at::DATE - date)::INT AS days_late, count(*) AS change_count,
       sum(change_count) OVER (PARTITION BY client_id ORDER BY days_late)
           / sum(change_count) OVER (PARTITION BY client_id) AS cumulative_share
FROM {{timed_bills}}
WHERE date IS NOT NULL
GROUP BY client_id, days_late
