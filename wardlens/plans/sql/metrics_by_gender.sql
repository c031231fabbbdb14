-- uses: scores
SELECT model, gender, count(*) AS n_rows, sum(sepsislabel)::BIGINT AS n_positive,
    (avg(mid_rank) FILTER (sepsislabel = 1) - (n_positive + 1) / 2)
        / nullif(n_rows - n_positive, 0) AS auroc,
    coalesce(avg(sepsislabel) FILTER (score >= 0.5), 0) AS "precision",
    coalesce(avg((score >= 0.5)::INT) FILTER (sepsislabel = 1), 0) AS recall
FROM (
    SELECT *,
        rank() OVER (PARTITION BY model, gender ORDER BY score)
            + (count(*) OVER (PARTITION BY model, gender, score) - 1) / 2 AS mid_rank
    FROM scores JOIN (SELECT row_id, gender FROM icu_hours WHERE gender IS NOT NULL) USING (row_id)
    WHERE split = 'test'
)
GROUP BY model, gender
