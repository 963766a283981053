-- Every logged model's ROC-AUC, from the rank sum of its positives.
WITH usable AS (
    SELECT * FROM holdout_scores
    WHERE label IN (0, 1) AND prediction IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)
),
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY run_id, model ORDER BY score)
            + (count(*) OVER (PARTITION BY run_id, model, score) - 1) / 2 AS midrank
    FROM usable
),
counts AS (
    SELECT run_id, model,
        count(*) FILTER (label = 0 AND prediction = 0) AS tn,
        count(*) FILTER (label = 0 AND prediction = 1) AS fp,
        count(*) FILTER (label = 1 AND prediction = 0) AS fn,
        count(*) FILTER (label = 1 AND prediction = 1) AS tp,
        sum(midrank) FILTER (label = 1) AS rank_sum
    FROM ranked GROUP BY ALL
)
SELECT run_id, model, tp + fn AS positives, tn + fp AS negatives,
    (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (tn + fp), 0) AS roc_auc
FROM counts
