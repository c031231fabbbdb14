SELECT * EXCLUDE (own_hour) REPLACE (own_hour AS iculos)
FROM (
    SELECT last_value(COLUMNS(* EXCLUDE (sbp, dbp, map_mmhg, sepsislabel)) IGNORE NULLS)
            OVER (PARTITION BY patient_id ORDER BY iculos NULLS LAST, row_id),
        iculos AS own_hour
    FROM icu_hours
)
