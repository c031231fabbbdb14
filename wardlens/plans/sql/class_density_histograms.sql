-- uses: cells
WITH ranges AS (
    SELECT column_name, row_label, if(column_name = 'age', 40, 50) AS bins, count(*) AS n,
        min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi
    FROM cells
    WHERE v IS NOT NULL AND row_label IS NOT NULL
    GROUP BY column_name, row_label
    QUALIFY column_name IN ('hr', 'o2sat', 'temp_c', 'resp', 'age')
        OR column_name IN ('creatinine', 'bun', 'lactate', 'wbc', 'glucose', 'platelets')
        AND count(*) OVER (PARTITION BY column_name) = 2
), binned AS (
    SELECT column_name, row_label, v,
        least(floor((v - lo) * bins / (hi - lo)), bins - 1)::INT AS bin_no
    FROM cells JOIN ranges USING (column_name, row_label)
)
SELECT column_name, row_label AS sepsislabel, bin_no, lo + bin_no * width AS bin_low,
    lo + (bin_no + 1) * width AS bin_high, count(v) AS n_values,
    count(v) / any_value(n * width) AS density
FROM (SELECT *, (hi - lo) / bins AS width, unnest(range(bins))::INT AS bin_no FROM ranges)
LEFT JOIN binned USING (column_name, row_label, bin_no)
GROUP BY ALL
