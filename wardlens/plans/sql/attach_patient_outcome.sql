-- uses: patient_outcomes
SELECT row_id, patient_id, iculos, sepsislabel, outcome, onset_iculos
FROM icu_hours JOIN patient_outcomes USING (patient_id)
