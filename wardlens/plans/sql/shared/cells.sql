-- One row per hourly row and value column, gaps included.
SELECT *
FROM (
    SELECT row_id, patient_id, sepsislabel AS row_label,
        COLUMNS(* EXCLUDE (row_id, patient_id))::DOUBLE
    FROM icu_hours
)
UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (row_id, patient_id, row_label))))
