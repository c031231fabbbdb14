WITH lines AS (
    SELECT row_number() OVER (ORDER BY line_id) - 2 AS row_id,
        regexp_replace(line_text, '\r$', '') AS line
    FROM combined_csv
    WHERE line_text NOT IN ('', chr(13))
), cut AS (
    SELECT row_id, regexp_extract_all(
        if(row_id < 0, ltrim(line, chr(65279)), line) || ',', '("(?:[^"]|"")*"|[^,]*),', 1
    ) AS parts
    FROM lines
), cells AS (
    SELECT row_id, width, place,
        if(part LIKE '"%"', replace(part[2:-2], '""', '"'), part) AS cell
    FROM (
        SELECT row_id, len(parts) AS width, unnest(parts) AS part,
            generate_subscripts(parts, 1) AS place
        FROM cut
    )
), typed AS (
    SELECT body.row_id, head.cell AS heading, body.cell, column_name,
        if(regexp_full_match(body.cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
            try_cast(body.cell AS DOUBLE), NULL) AS number,
        column_name IS NULL OR body.cell IN ('', 'NaN') OR coalesce(isfinite(number) AND (
            column_name NOT IN ('gender', 'iculos', 'sepsislabel')
            OR number = try_cast(number AS INT)
        ), false) AS is_readable
    FROM cells AS body
    JOIN (FROM cells WHERE row_id < 0) AS head USING (width, place)
    LEFT JOIN feature_catalog ON file_header = head.cell
    WHERE body.row_id >= 0
), good AS (
    SELECT row_id, max(cell) FILTER (heading = 'patient_id') AS patient_id,
        map_from_entries(list((column_name, number)) FILTER (column_name IS NOT NULL)) AS numbers
    FROM typed
    GROUP BY row_id
    HAVING bool_and(is_readable) AND patient_id <> ''
)
SELECT row_id, patient_id,
    numbers['hr'] AS hr, numbers['o2sat'] AS o2sat, numbers['temp_c'] AS temp_c,
    numbers['sbp'] AS sbp, numbers['map_mmhg'] AS map_mmhg, numbers['dbp'] AS dbp,
    numbers['resp'] AS resp, numbers['etco2'] AS etco2, numbers['baseexcess'] AS baseexcess,
    numbers['hco3'] AS hco3, numbers['fio2'] AS fio2, numbers['ph'] AS ph,
    numbers['paco2'] AS paco2, numbers['sao2'] AS sao2, numbers['ast'] AS ast,
    numbers['bun'] AS bun, numbers['alkalinephos'] AS alkalinephos,
    numbers['calcium'] AS calcium, numbers['chloride'] AS chloride,
    numbers['creatinine'] AS creatinine, numbers['bilirubin_direct'] AS bilirubin_direct,
    numbers['glucose'] AS glucose, numbers['lactate'] AS lactate,
    numbers['magnesium'] AS magnesium, numbers['phosphate'] AS phosphate,
    numbers['potassium'] AS potassium, numbers['bilirubin_total'] AS bilirubin_total,
    numbers['troponini'] AS troponini, numbers['hct'] AS hct, numbers['hgb'] AS hgb,
    numbers['ptt'] AS ptt, numbers['wbc'] AS wbc, numbers['fibrinogen'] AS fibrinogen,
    numbers['platelets'] AS platelets, numbers['age'] AS age, numbers['gender']::INT AS gender,
    numbers['unit1'] AS unit1, numbers['unit2'] AS unit2, numbers['hospadmtime'] AS hospadmtime,
    numbers['iculos']::INT AS iculos, numbers['sepsislabel']::INT AS sepsislabel
FROM good
