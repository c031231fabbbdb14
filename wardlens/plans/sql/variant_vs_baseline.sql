-- uses: result_cells
WITH paired AS (
    SELECT study_id, file_name, variant, model
    FROM result_files
    JOIN (VALUES
        ('dt_missingness', 'dt_missingness'), ('dt_missingness', 'baseline_dt'),
        ('nn_pos_weight', 'nn_pos_weight'), ('nn_pos_weight', 'baseline_nn')
    ) members(variant, model) ON file_name = model || '_metrics.csv'
    QUALIFY count(*) OVER (PARTITION BY study_id, variant) = 2
)
SELECT *
FROM (
    SELECT study_id, variant, model, line_no, split, heading, v
    FROM paired JOIN result_cells USING (study_id, file_name)
    WHERE line_no IS NOT NULL
)
PIVOT (max(v) FOR heading IN ('auroc', 'f1', 'precision', 'recall'))
