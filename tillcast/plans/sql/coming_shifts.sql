-- The 21 meal periods after each tenant's last demand date.
-- uses: daypart_vocabularies
SELECT client_id, vocabulary, slot, last_date + 1 + (slot - 1) // 3 AS date,
       ['Breakfast', 'Lunch', 'Dinner'][1 + (slot - 1) % 3] AS daypart,
       (isodow(date) - 1)::INT AS day_of_week
FROM (SELECT *, unnest(range(1, 22))::INT AS slot FROM daypart_vocabularies)
