WITH drawn AS (
    SELECT patient_id, count(*) AS n_rows, count(*) OVER () AS n,
        row_number() OVER (ORDER BY md5('42:' || patient_id), patient_id) AS place
    FROM icu_hours
    GROUP BY patient_id
)
SELECT patient_id,
    CASE
        WHEN place <= ceil(n / 5) THEN 'test'
        WHEN place <= ceil(n / 5) + ceil((n - ceil(n / 5)) / 10) THEN 'val'
        ELSE 'train'
    END AS split,
    n_rows
FROM drawn
