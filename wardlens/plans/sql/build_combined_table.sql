-- uses: file_cells
SELECT * REPLACE (gender::INT AS gender, iculos::INT AS iculos, sepsislabel::INT AS sepsislabel)
FROM (SELECT folder, patient_id, line_no, column_name, v FROM file_cells WHERE good)
PIVOT (max(v) FOR column_name IN (
    'hr', 'o2sat', 'temp_c', 'sbp', 'map_mmhg', 'dbp', 'resp', 'etco2', 'baseexcess', 'hco3',
    'fio2', 'ph',
    'paco2', 'sao2', 'ast', 'bun', 'alkalinephos', 'calcium', 'chloride', 'creatinine',
    'bilirubin_direct',
    'glucose', 'lactate', 'magnesium', 'phosphate', 'potassium', 'bilirubin_total', 'troponini',
    'hct', 'hgb',
    'ptt', 'wbc', 'fibrinogen', 'platelets', 'age', 'gender', 'unit1', 'unit2', 'hospadmtime',
    'iculos',
    'sepsislabel'
))
