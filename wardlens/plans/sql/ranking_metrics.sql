-- uses: scores
SELECT model, split, fold, count(*) AS n_rows, sum(sepsislabel)::BIGINT AS n_positive,
    (avg(mid_rank) FILTER (sepsislabel = 1) - (n_positive + 1) / 2)
        / nullif(n_rows - n_positive, 0) AS auroc,
    avg(share_above) FILTER (sepsislabel = 1) AS auprc
FROM (
    SELECT *,
        rank() OVER (PARTITION BY model, split, fold ORDER BY score)
            + (count(*) OVER (PARTITION BY model, split, fold, score) - 1) / 2 AS mid_rank,
        avg(sepsislabel) OVER (PARTITION BY model, split, fold ORDER BY score DESC) AS share_above
    FROM scores
)
GROUP BY model, split, fold
