SELECT *, (COLUMNS(* EXCLUDE (row_id)) IS NULL)::INT AS "\0_missing"
FROM (SELECT * EXCLUDE (patient_id, sbp, dbp, map_mmhg, sepsislabel) FROM icu_hours)
