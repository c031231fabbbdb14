-- One row per line and value column, with whether the whole line is good.
-- uses: file_lines
WITH lines AS (
    SELECT folder, file_name, header, unnest(body) AS line_text,
        generate_subscripts(body, 1)::INT AS line_no
    FROM file_lines
), placed AS (
    SELECT folder, file_name, line_no, line_text, column_name, len(parts) = len(header) AS fits,
        nullif(nullif(parts[list_position(header, file_header)], ''), 'NaN') AS cell
    FROM (SELECT *, string_split(line_text, '|') AS parts FROM lines), feature_catalog
), typed AS (
    SELECT *,
        CASE
            WHEN column_name IN ('gender', 'iculos', 'sepsislabel')
                THEN if(regexp_full_match(cell, '[+-]?\d+'), try_cast(cell AS INT), NULL)
            WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(cell AS DOUBLE)
        END AS v
    FROM placed
)
SELECT folder, file_name, file_name[:-5] AS patient_id, line_no, line_text, column_name, v,
    bool_and(fits AND (cell IS NULL OR coalesce(isfinite(v), false)))
        OVER (PARTITION BY folder, file_name, line_no) AS good
FROM typed
