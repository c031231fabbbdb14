-- uses: result_cells
WITH last_lines AS (
    SELECT study_id, model, splits.split, first_cell, heading,
        if(regexp_full_match(cell, '[+-]?\d+'), try_cast(cell AS BIGINT), NULL) AS n
    FROM result_cells,
        (VALUES ('baseline_nn'), ('deep_nn'), ('dropout_nn')) models(model),
        (VALUES ('val'), ('test')) splits(split)
    WHERE file_name = model || '_confmat_' || splits.split || '.csv'
    QUALIFY rank() OVER (PARTITION BY study_id, file_name, first_cell ORDER BY line_no DESC) = 1
), matrices AS (
    SELECT study_id, model, split,
        max(n) FILTER (first_cell = 'true_no_sepsis' AND heading = 'pred_no_sepsis') AS tn,
        max(n) FILTER (first_cell = 'true_no_sepsis' AND heading = 'pred_sepsis') AS fp,
        max(n) FILTER (first_cell = 'true_sepsis' AND heading = 'pred_no_sepsis') AS fn,
        max(n) FILTER (first_cell = 'true_sepsis' AND heading = 'pred_sepsis') AS tp
    FROM last_lines
    GROUP BY ALL
)
SELECT m.*, m.tp - b.tp AS extra_tp, m.fp - b.fp AS extra_fp
FROM matrices m LEFT JOIN matrices b ON b.model = 'baseline_nn' AND b.study_id = m.study_id
    AND b.split = m.split
