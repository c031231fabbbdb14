SELECT count(*) AS n_rows, count(DISTINCT patient_id) AS n_patients,
    42 AS n_columns, 38 AS n_double_columns, 3 AS n_int_columns, 1 AS n_string_columns
FROM icu_hours
