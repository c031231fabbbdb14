-- uses: value_columns, cells
WITH pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS n,
        if(min(a.v) < max(a.v) AND min(b.v) < max(b.v), corr(a.v, b.v), NULL) AS r
    FROM cells a JOIN cells b USING (row_id)
    WHERE a.v IS NOT NULL AND b.v IS NOT NULL
    GROUP BY ALL
)
SELECT column_a, column_b, coalesce(n, 0) AS n_pairs, if(abs(r) < 1e-12, 0, r) AS r
FROM value_columns a(column_a) CROSS JOIN value_columns b(column_b)
LEFT JOIN pairs USING (column_a, column_b)
