-- uses: result_cells
WITH rules(baseline, variant, metric, test, bound) AS (VALUES
    ('baseline_regression', 'ffill_regression', 'r2', 'at least', 0.02),
    ('baseline_regression', 'ols_feature_selection_regression', 'rmse', 'at most', 1),
    ('baseline_regression', 'ols_feature_selection_regression', 'r2', 'size at most', 0.02),
    ('baseline_regression', 'ols_feature_selection_regression', 'num_features', 'below', 0),
    ('linear', 'ridge', 'r2', 'size below', 0.02),
    ('linear', 'lasso', 'r2', 'size below', 0.02),
    ('baseline_dt', 'dt_missingness', 'auroc', 'at least', 0.03),
    ('baseline_dt', 'borderlinesmote_dt', 'recall', 'above', 0),
    ('baseline_dt', 'borderlinesmote_dt', 'f1', 'above', 0),
    ('baseline_dt', 'gradient_boosting', 'recall', 'above', 0),
    ('baseline_dt', 'gradient_boosting', 'f1', 'above', 0),
    ('baseline_dt', 'gradient_boosting', 'auroc', 'above', 0),
    ('baseline_nn', 'nn_pos_weight', 'recall', 'at least', 0.10),
    ('baseline_nn', 'nn_pos_weight', 'auroc', 'at least', 0.03),
    ('baseline_nn', 'deep_nn', 'recall', 'above', 0),
    ('baseline_nn', 'deep_nn', 'f1', 'above', 0),
    ('baseline_nn', 'dropout_nn', 'recall', 'above', 0),
    ('baseline_nn', 'dropout_nn', 'f1', 'above', 0),
    ('baseline_nn', 'dropout_nn', 'auroc', 'above', 0)
), figures AS (
    SELECT study_id, file_name, NULL AS line_model, heading, v
    FROM result_cells
    WHERE split = 'test'
    QUALIFY rank() OVER (PARTITION BY study_id, file_name ORDER BY line_no DESC) = 1
    UNION ALL
    SELECT study_id, NULL, line_model, heading, v
    FROM result_cells
    WHERE file_name = 'regression_results.csv'
    QUALIFY rank() OVER (PARTITION BY study_id, line_model ORDER BY line_no DESC) = 1
), sides AS (
    SELECT studies.study_id, variant, metric, test, bound::DOUBLE AS bound,
        model = variant AS is_variant, v
    FROM (SELECT DISTINCT study_id FROM result_files) studies
    CROSS JOIN (SELECT *, unnest([baseline, variant]) AS model FROM rules)
    LEFT JOIN figures ON figures.study_id = studies.study_id AND if(
        baseline = 'linear',
        line_model = model AND heading = 'Test R^2',
        file_name = model || '_metrics.csv' AND heading = metric
    )
), verdicts AS (
    SELECT study_id, variant, metric,
        round(max(v) FILTER (is_variant)
            - if(metric = 'num_features', 37, max(v) FILTER (NOT is_variant)), 9) AS delta,
        CASE test
            WHEN 'at least' THEN delta >= bound
            WHEN 'at most' THEN delta <= bound
            WHEN 'above' THEN delta > bound
            WHEN 'below' THEN delta < bound
            WHEN 'size at most' THEN abs(delta) <= bound
            WHEN 'size below' THEN abs(delta) < bound
        END AS passed
    FROM sides
    GROUP BY study_id, variant, metric, test, bound
)
SELECT *, CASE WHEN NOT bool_and(passed) OVER own THEN false WHEN count(passed) OVER own = count(*)
    OVER own THEN true END
    AS accepted
FROM verdicts
WINDOW own AS (PARTITION BY study_id, variant)
