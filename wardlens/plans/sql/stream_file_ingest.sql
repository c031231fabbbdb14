-- uses: file_cells
SELECT folder, patient_id, count(DISTINCT line_no) AS n_rows, count(v) AS n_values,
    max(v) FILTER (column_name = 'iculos')::INT AS stay_hours,
    max(v) FILTER (column_name = 'sepsislabel')::INT AS outcome,
    avg(v) FILTER (column_name = 'hr') AS mean_hr
FROM file_cells
WHERE good
GROUP BY ALL
