-- uses: sales_training_set, task_features
WITH feature_values AS (
    SELECT client_id, split, total_sales, unnest(features) AS x,
           unnest((SELECT feature_names FROM task_features WHERE task = 'sales')) AS feature
    FROM sales_training_set
), train AS (
    SELECT client_id, feature, avg(x) AS train_mean, stddev_pop(x) AS spread,
           stddev_pop(total_sales) AS label_spread, corr(x, total_sales) AS correlation
    FROM feature_values WHERE split = 'train' GROUP BY ALL
), test AS (
    SELECT client_id, feature, avg(x) AS test_mean
    FROM feature_values WHERE split = 'test' GROUP BY ALL
)
SELECT client_id, feature, train_mean, if(spread < 1e-6, 0, spread) AS train_stddev, test_mean,
       if(spread < 1e-6 OR label_spread < 1e-6, NULL, correlation) AS label_correlation
FROM train JOIN test USING (client_id, feature)
