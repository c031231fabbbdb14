SELECT model, split, fold, count(*) AS n_rows, sqrt(avg(pow(map_mmhg - estimate, 2))) AS rmse,
    avg(abs(map_mmhg - estimate)) AS mae,
    if(min(map_mmhg) < max(map_mmhg), 1 - avg(pow(map_mmhg - estimate, 2)) / var_pop(map_mmhg),
        NULL) AS r2
FROM pressure_estimates
WHERE map_mmhg IS NOT NULL AND estimate IS NOT NULL
GROUP BY ALL
