-- uses: file_cells
SELECT folder, column_name, count(*) AS n_rows,
    100 * (count(*) - count(v)) / count(*) AS missing_pct,
    count(DISTINCT patient_id) FILTER (v IS NOT NULL) AS n_patients_measured, avg(v) AS mean
FROM file_cells
WHERE good
GROUP BY ALL
