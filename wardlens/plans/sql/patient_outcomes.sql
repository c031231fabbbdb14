SELECT patient_id, count(*) AS n_rows, max(iculos) AS stay_hours, max(sepsislabel) AS outcome,
    min(iculos) FILTER (sepsislabel = 1) AS onset_iculos
FROM icu_hours
GROUP BY patient_id
