-- uses: scores
SELECT DISTINCT model, split, score AS threshold,
    sum(sepsislabel) OVER above::BIGINT AS tp, sum(1 - sepsislabel) OVER above::BIGINT AS fp,
    tp / (tp + fp) AS "precision",
    tp / nullif(sum(sepsislabel) OVER pooled, 0) AS recall,
    fp / nullif(sum(1 - sepsislabel) OVER pooled, 0) AS false_positive_rate
FROM scores
WINDOW pooled AS (PARTITION BY model, split),
    above AS (PARTITION BY model, split ORDER BY score DESC)
