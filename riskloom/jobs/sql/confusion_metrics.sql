-- Confusion counts and rates of every logged model.
WITH usable AS (
    SELECT * FROM holdout_scores
    WHERE label IN (0, 1) AND prediction IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)
),
counts AS (
    SELECT run_id, model,
        count(*) FILTER (label = 0 AND prediction = 0) AS tn,
        count(*) FILTER (label = 0 AND prediction = 1) AS fp,
        count(*) FILTER (label = 1 AND prediction = 0) AS fn,
        count(*) FILTER (label = 1 AND prediction = 1) AS tp
    FROM usable GROUP BY ALL
)
SELECT *,
    (tp + tn) / (tn + fp + fn + tp) AS accuracy,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    coalesce(tp / nullif(tp + fn, 0), 0) AS sensitivity,
    coalesce(tn / nullif(tn + fp, 0), 0) AS specificity
FROM counts
