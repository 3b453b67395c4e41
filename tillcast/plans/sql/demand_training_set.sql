-- uses: daypart_demand, daypart_vocabularies
SELECT client_id, date, daypart, vocabulary,
       list_prepend(day_of_week, list_transform(vocabulary, lambda v: (v = daypart)::INT))::DOUBLE[]
           AS features,
       total_bills,
       if(dense_rank() OVER (PARTITION BY client_id ORDER BY date DESC) <= 7, 'test', 'train')
           AS split
FROM daypart_demand JOIN daypart_vocabularies USING (client_id)
