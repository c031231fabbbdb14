SELECT task, model, patient_id, count(DISTINCT (split, fold))::INT AS n_places, count(*) AS n_rows,
    bool_or(split = 'cv_train') AND bool_or(split IN ('val', 'test')) AS in_train_and_holdout
FROM (
    SELECT 'classification' AS task, model, patient_id, split, fold FROM risk_scores
    UNION ALL
    SELECT 'regression', model, patient_id, split, fold FROM pressure_estimates
)
GROUP BY ALL
HAVING n_places > 1
