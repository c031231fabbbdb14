-- uses: scores
WITH classes AS (
    SELECT model, split, entry,
        count(*) FILTER (sepsislabel = code AND (score >= 0.5)::INT = code) AS hits,
        count(*) FILTER ((score >= 0.5)::INT = code) AS calls,
        count(*) FILTER (sepsislabel = code) AS support,
        hits / greatest(calls, 1) AS p, hits / greatest(support, 1) AS r,
        2 * hits / greatest(calls + support, 1) AS f
    FROM scores, (VALUES (0, 'No Sepsis'), (1, 'Sepsis')) entries(code, entry)
    WHERE split IN ('val', 'test')
    GROUP BY model, split, entry
)
SELECT model, split, entry, p AS "precision", r AS recall, f AS f1, support FROM classes
UNION ALL
SELECT model, split, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY ALL
UNION ALL
SELECT model, split, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
FROM classes GROUP BY ALL
UNION ALL
SELECT model, split, 'weighted avg', wavg(p, support), wavg(r, support), wavg(f, support),
    sum(support)::BIGINT
FROM classes
GROUP BY model, split
