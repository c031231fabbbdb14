-- uses: features, cells
WITH ranked AS (
    SELECT feature, row_label, count(*) OVER (PARTITION BY feature, v)::DOUBLE AS t,
        rank() OVER (PARTITION BY feature ORDER BY v) + (t - 1) / 2 AS mid_rank
    FROM cells JOIN features ON feature = column_name
    WHERE v IS NOT NULL AND row_label IS NOT NULL
), summed AS (
    SELECT feature, count(*)::DOUBLE AS n, sum(1 - row_label)::BIGINT AS n0,
        sum(row_label)::BIGINT AS n1,
        sum(mid_rank * row_label) - n1 * (n1 + 1) / 2 AS u, sum(t * t - 1) AS ties,
        max(t) = n AS all_equal
    FROM ranked
    GROUP BY feature
)
SELECT *, if(all_equal, 0,
    (abs(u - n0 * n1 / 2) - 0.5) / sqrt(n0 * n1 / 12 * (n + 1 - ties / (n * (n - 1))))) AS z
FROM summed
WHERE least(n0, n1) >= 5
