-- The export lines that belong in the quarantine.
-- uses: export_line_outcomes
SELECT line_id, file_name, raw_line, outcome AS reason
FROM export_line_outcomes
WHERE outcome NOT IN ('accepted', 'accepted_without_time', 'header')
