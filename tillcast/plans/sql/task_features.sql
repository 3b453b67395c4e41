-- The features of each task, in order.
SELECT 'sales' AS task,
       ['day_of_week', 'month', 'lag_1', 'lag_7', 'lag_14',
        'rolling_mean_7', 'rolling_mean_14', 'rolling_mean_30', 'rolling_std_7'] AS feature_names
UNION ALL
SELECT 'demand', ['day_of_week', 'daypart_Breakfast', 'daypart_Dinner', 'daypart_Lunch']
