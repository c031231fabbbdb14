-- The header and the later lines of each patient file.
SELECT folder, file_name, coalesce(string_split(lines[1], '|'), []) AS header, lines[2:] AS body
FROM (
    SELECT folder, file_name,
        list_filter(regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n'),
            lambda l: l <> '') AS lines
    FROM patient_files
    WHERE folder IN ('training_setA', 'training_setB') AND ends_with(file_name, '.psv')
)
