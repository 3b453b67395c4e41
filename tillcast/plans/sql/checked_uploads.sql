-- Every upload, whether it is current and usable, and its weights in feature order.
-- uses: task_features
SELECT u.*,
       row_number() OVER (
           PARTITION BY client_id, task ORDER BY uploaded_at DESC, upload_id DESC
       ) = 1 AS is_current,
       coalesce(feature_names IS NOT NULL AND isfinite(intercept) AND len(terms) = len(list_filter(
           terms, lambda t: isfinite(t.weight) AND list_contains(feature_names, t.feature))), false)
           AS usable,
       list_transform(feature_names, lambda f: coalesce(list_sum(
           list_transform(terms, lambda t: if(t.feature = f, t.weight, 0))), 0)) AS weights
FROM model_uploads u LEFT JOIN task_features USING (task)
