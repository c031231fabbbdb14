SELECT row_id, coalesce(COLUMNS(* EXCLUDE (row_id)), median(COLUMNS(* EXCLUDE (row_id))) OVER ())
FROM (SELECT * EXCLUDE (patient_id, sbp, dbp, map_mmhg, sepsislabel) FROM icu_hours)
