-- One row per cell of each result file. A file without cells keeps one row.
WITH files AS (
    SELECT study_id, file_name,
        list_filter(regexp_split_to_array(file_text, '\r?\n'), lambda l: l <> '') AS lines
    FROM result_files
), numbered AS (
    SELECT study_id, file_name, string_split(lines[1], ',') AS header,
        string_split(unnest(lines[2:]), ',') AS parts,
        generate_subscripts(lines[2:], 1)::INT AS line_no
    FROM files
), named AS (
    SELECT study_id, file_name, line_no, parts[1] AS first_cell, heading,
        nullif(parts[list_position(header, 'split')], '') AS split,
        parts[list_position(header, 'Model')] AS line_model,
        parts[list_position(header, heading)] AS cell
    FROM (SELECT *, unnest(list_distinct(header)) AS heading FROM numbered)
)
SELECT * EXCLUDE (file_text),
    if(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(cell AS DOUBLE),
        NULL) AS v
FROM result_files LEFT JOIN named USING (study_id, file_name)
