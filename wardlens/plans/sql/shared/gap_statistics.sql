-- uses: features, cells, patient_outcomes
SELECT *, (a + b + c + d) * pow(greatest(abs(a * d - b * c) - (a + b + c + d) / 2, 0), 2)
    / ((a + b) * (c + d) * (a + c) * (b + d)) AS chi2
FROM (
    SELECT feature,
        count(*) FILTER (outcome = 0 AND v IS NULL)::DOUBLE AS a,
        count(v) FILTER (outcome = 0)::DOUBLE AS b,
        count(*) FILTER (outcome = 1 AND v IS NULL)::DOUBLE AS c,
        count(v) FILTER (outcome = 1)::DOUBLE AS d
    FROM cells JOIN features ON feature = column_name JOIN patient_outcomes USING (patient_id)
    GROUP BY feature
)
WHERE least(a + b, c + d, a + c, b + d) > 0
