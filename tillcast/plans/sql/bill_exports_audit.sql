-- uses: export_line_outcomes
SELECT file_name, outcome, count(*) AS line_count, min(line_id) AS first_line_id
FROM export_line_outcomes
GROUP BY file_name, outcome
