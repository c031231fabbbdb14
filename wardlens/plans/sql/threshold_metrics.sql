-- uses: scores
SELECT model, split, fold, count(*) AS n_rows,
    count(*) FILTER (sepsislabel = 0 AND score < 0.5) AS tn,
    count(*) FILTER (sepsislabel = 0 AND score >= 0.5) AS fp,
    count(*) FILTER (sepsislabel = 1 AND score < 0.5) AS fn,
    count(*) FILTER (sepsislabel = 1 AND score >= 0.5) AS tp,
    (tp + tn) / n_rows AS accuracy,
    tp / greatest(tp + fp, 1) AS "precision",
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM scores
GROUP BY model, split, fold
