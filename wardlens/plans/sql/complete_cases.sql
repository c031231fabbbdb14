-- uses: patient_split
SELECT *, if(split = 'train',
    count(*) OVER (PARTITION BY split) / (2 * count(*) OVER (PARTITION BY split, sepsislabel)),
    NULL)
    AS class_weight
FROM (
    SELECT row_id, patient_id, split, hr, o2sat, temp_c, resp, age, iculos, sepsislabel
    FROM icu_hours JOIN patient_split USING (patient_id)
)
WHERE COLUMNS(*) IS NOT NULL
