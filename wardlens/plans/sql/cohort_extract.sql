SELECT cohort, row_id, patient_id, iculos, hr, map_mmhg, sepsislabel
FROM icu_hours JOIN (SELECT DISTINCT cohort, patient_id FROM cohort_members) USING (patient_id)
