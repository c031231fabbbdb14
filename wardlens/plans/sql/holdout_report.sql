-- uses: ranking_metrics, threshold_metrics
SELECT model, split, sum(n_rows)::BIGINT AS n_rows,
    avg(auroc) AS auroc, stddev_pop(auroc) FILTER (split = 'cv_train') AS auroc_std,
    avg(auprc) AS auprc, stddev_pop(auprc) FILTER (split = 'cv_train') AS auprc_std,
    avg(f1) AS f1, stddev_pop(f1) FILTER (split = 'cv_train') AS f1_std,
    avg("precision") AS "precision",
    stddev_pop("precision") FILTER (split = 'cv_train') AS precision_std,
    avg(recall) AS recall, stddev_pop(recall) FILTER (split = 'cv_train') AS recall_std
FROM ranking_metrics JOIN threshold_metrics USING (model, split, fold, n_rows)
GROUP BY ALL
