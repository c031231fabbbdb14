-- uses: cells
WITH ranges AS (
    SELECT column_name, if(column_name = 'map_mmhg', 80, 50) AS bins,
        min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi
    FROM cells
    WHERE column_name IN ('hr', 'o2sat', 'temp_c', 'resp', 'etco2', 'map_mmhg') AND v IS NOT NULL
    GROUP BY column_name
), binned AS (
    SELECT column_name, v, least(floor((v - lo) * bins / (hi - lo)), bins - 1)::INT AS bin_no
    FROM cells JOIN ranges USING (column_name)
)
SELECT column_name, bin_no, lo + bin_no * (hi - lo) / bins AS bin_low,
    lo + (bin_no + 1) * (hi - lo) / bins AS bin_high, count(v) AS n_values
FROM (SELECT *, unnest(range(bins))::INT AS bin_no FROM ranges)
LEFT JOIN binned USING (column_name, bin_no)
GROUP BY ALL
