-- uses: regression_metrics
SELECT model, split, sum(n_rows)::BIGINT AS n_rows,
    avg(rmse) AS rmse, stddev_pop(rmse) FILTER (split = 'cv_train') AS rmse_std,
    avg(mae) AS mae, stddev_pop(mae) FILTER (split = 'cv_train') AS mae_std,
    avg(r2) AS r2, stddev_pop(r2) FILTER (split = 'cv_train') AS r2_std
FROM regression_metrics
GROUP BY ALL
