-- Both families of tests. SQL has no erfc, so its power series and its continued fraction are
-- spelled out.
-- uses: gap_statistics, shift_statistics
WITH tests AS (
    SELECT 'gaps' AS test, feature, sqrt(chi2 / 2) AS x FROM gap_statistics
    UNION ALL
    SELECT 'shift', feature, greatest(z, 0) / sqrt(2) FROM shift_statistics
), tails AS (
    SELECT test, feature,
        CASE
            WHEN x < 2 THEN 1
                - exp(-x * x) * list_sum(list_transform(range(60),
                lambda k: pow(x, 2 * k + 1) / gamma(k + 1.5)))
            ELSE exp(-x * x) / sqrt(pi())
                / list_reduce(list_transform(range(200, 0, -1), lambda k: k / 2), lambda rest,
                    half: x + half / rest)
        END AS tail
    FROM tests
), scaled AS (
    SELECT test, feature, if(tail < 1e-300, 0, tail) AS p_value,
        row_number() OVER (PARTITION BY test ORDER BY tail) AS place,
        p_value * count(*) OVER (PARTITION BY test) / place AS step
    FROM tails
)
SELECT test, feature, p_value,
    least(min(step) OVER (PARTITION BY test ORDER BY place DESC), 1) AS p_bh FROM scaled
