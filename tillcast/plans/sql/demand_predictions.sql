-- What every usable demand upload predicts for each weekday and daypart.
-- uses: checked_uploads
SELECT client_id, upload_id, is_current, cell // 3 AS day_of_week,
       ['Breakfast', 'Dinner', 'Lunch'][1 + cell % 3] AS daypart,
       intercept + weights[1] * day_of_week + weights[2 + cell % 3] AS predicted_bills
FROM (SELECT *, unnest(range(21)) AS cell FROM checked_uploads WHERE task = 'demand' AND usable)
