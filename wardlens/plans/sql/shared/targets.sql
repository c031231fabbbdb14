-- Each row once per task, with that task's target and the patient's split.
-- uses: patient_split
SELECT task, row_id, patient_id, split, if(task = 'regression', map_mmhg, sepsislabel) AS target
FROM icu_hours JOIN patient_split USING (patient_id),
    (VALUES ('regression'), ('classification')) tasks(task)
