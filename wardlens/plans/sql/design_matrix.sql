-- uses: patient_split
WITH labelled AS (
    SELECT * EXCLUDE (patient_id, sbp, dbp, map_mmhg, n_rows)
    FROM icu_hours JOIN patient_split USING (patient_id)
    WHERE sepsislabel IS NOT NULL
), filled AS (
    SELECT row_id, split, sepsislabel,
        coalesce(
            COLUMNS(* EXCLUDE (row_id, split, sepsislabel)),
            favg(if(split = 'train', COLUMNS(* EXCLUDE (row_id, split, sepsislabel)), NULL)) OVER ()
        )
    FROM labelled
)
SELECT row_id, split, sepsislabel,
    (
        COLUMNS(* EXCLUDE (row_id, split, sepsislabel))
        - favg(if(split = 'train', COLUMNS(* EXCLUDE (row_id, split, sepsislabel)), NULL)) OVER ()
    ) / coalesce(
        nullif(round(stddev_pop(if(split = 'train', COLUMNS(* EXCLUDE (row_id, split, sepsislabel)),
            NULL)) OVER (), 12), 0),
        1
    )
FROM filled
