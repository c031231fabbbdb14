-- uses: file_lines, rejected_lines
WITH bad AS (
    SELECT folder, file_name, count(*) AS n_bad, min(line_no) AS first_bad_line
    FROM rejected_lines GROUP BY ALL
), taken AS (
    SELECT folder, file_name,
        CASE WHEN len(body) = 0 THEN 'empty' WHEN n_bad > 0 THEN 'damaged' ELSE 'ok' END AS status,
        len(body) - coalesce(n_bad, 0) AS n_good_lines,
        coalesce(n_bad, 0) AS n_bad_lines,
        first_bad_line,
        len(list_filter(known, lambda h: NOT list_contains(header, h)))::INT AS n_absent_columns,
        len(list_filter(header, lambda h: NOT list_contains(known, h)))::INT AS n_unknown_columns,
        count(*) OVER (PARTITION BY file_name) = 2 AS in_both_folders
    FROM file_lines LEFT JOIN bad USING (folder, file_name),
        (SELECT list(file_header) AS known FROM feature_catalog)
)
SELECT folder, file_name, coalesce(status, 'ignored') AS status,
    taken.* EXCLUDE (folder, file_name, status)
FROM patient_files LEFT JOIN taken USING (folder, file_name)
