-- uses: coming_shifts
SELECT client_id, date, daypart, slot,
       list_prepend(day_of_week, list_transform(vocabulary, lambda v: (v = daypart)::INT))::DOUBLE[]
           AS features
FROM coming_shifts
