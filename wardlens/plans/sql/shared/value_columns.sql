-- The names of the value columns, also for a table without rows.
SELECT column_name
FROM (SELECT count(COLUMNS(* EXCLUDE (row_id, patient_id))) FROM icu_hours)
UNPIVOT (n FOR column_name IN (COLUMNS(*)))
