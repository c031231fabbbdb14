-- uses: targets
SELECT task, split, count(target) AS n_rows, count(row_id) - count(target) AS n_dropped,
    count(DISTINCT patient_id) FILTER (target IS NOT NULL) AS n_patients, avg(target) AS target_mean
FROM (VALUES ('regression'), ('classification')) tasks(task)
CROSS JOIN (VALUES ('train'), ('val'), ('test')) splits(split)
LEFT JOIN targets USING (task, split)
GROUP BY ALL
