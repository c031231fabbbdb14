-- uses: patient_split
SELECT row_id, patient_id, split,
    coalesce(
        last_value(COLUMNS(* EXCLUDE (row_id, patient_id, split)) IGNORE NULLS) OVER patient,
        first_value(COLUMNS(* EXCLUDE (row_id, patient_id, split)) IGNORE NULLS)
            OVER (patient ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
        avg(if(split = 'train', COLUMNS(* EXCLUDE (row_id, patient_id, split)), NULL)) OVER ()
    )
FROM (
    SELECT * EXCLUDE (sbp, dbp, map_mmhg, sepsislabel, n_rows)
    FROM icu_hours JOIN patient_split USING (patient_id)
    WHERE map_mmhg IS NOT NULL
)
WINDOW patient AS (PARTITION BY patient_id ORDER BY row_id)
