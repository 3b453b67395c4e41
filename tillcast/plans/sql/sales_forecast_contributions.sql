-- uses: next_day_features, checked_uploads, task_features, tenant_selection
SELECT *, feature_value * weight AS contribution
FROM (
    SELECT client_id, date, unnest(list_prepend('intercept', feature_names)) AS term,
           unnest([1, day_of_week, month, lag_1, lag_7, lag_14,
                   rolling_mean_7, rolling_mean_14, rolling_mean_30, rolling_std_7])
               AS feature_value,
           unnest(list_prepend(intercept, weights)) AS weight
    FROM next_day_features
    JOIN tenant_selection USING (client_id)
    JOIN checked_uploads USING (client_id)
    JOIN task_features USING (task)
    WHERE task = 'sales' AND is_current AND usable
)
