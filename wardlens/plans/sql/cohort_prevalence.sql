WITH members AS (
    SELECT cohort, patient_id, count(row_id) AS n, count(sepsislabel) AS labelled,
        sum(sepsislabel) AS septic,
        max(iculos) AS stay
    FROM (SELECT DISTINCT cohort, patient_id FROM cohort_members)
    LEFT JOIN icu_hours USING (patient_id)
    GROUP BY ALL
)
SELECT cohort, count(*) FILTER (n > 0) AS n_patients,
    count(patient_id) FILTER (n = 0) AS n_unmatched,
    count(*) FILTER (septic > 0) AS n_septic_patients, sum(n)::BIGINT AS n_rows,
    100 * sum(septic) / nullif(sum(labelled), 0) AS row_prevalence_pct, avg(stay) AS mean_stay
FROM members
GROUP BY ALL
