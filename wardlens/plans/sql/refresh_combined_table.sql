-- uses: cells, file_cells
WITH refreshed AS (
    SELECT patient_id,
        if(patient_id IN (SELECT patient_id FROM icu_hours), 'replaced', 'added') AS action,
        column_name, v
    FROM file_cells
    WHERE good
    UNION ALL
    SELECT patient_id, 'kept', column_name, v
    FROM cells
    WHERE patient_id NOT IN (SELECT patient_id FROM file_cells WHERE good)
)
SELECT patient_id, action, count(*) FILTER (column_name = 'hr') AS n_rows, count(v) AS n_values,
    max(v) FILTER (column_name = 'iculos')::INT AS stay_hours,
    max(v) FILTER (column_name = 'sepsislabel')::INT AS outcome,
    avg(v) FILTER (column_name = 'hr') AS mean_hr
FROM refreshed
GROUP BY ALL
