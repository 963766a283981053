-- Every run's models with their rounded metrics and places.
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
),
exact AS (
    SELECT run_id, model,
        (tp + tn) / (tn + fp + fn + tp) AS accuracy,
        (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (tn + fp), 0) AS roc_auc,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
        coalesce(tp / nullif(tp + fn, 0), 0) AS sensitivity,
        coalesce(tn / nullif(tn + fp, 0), 0) AS specificity
    FROM counts
),
rounded AS (SELECT run_id, model, round_even(COLUMNS(* EXCLUDE (run_id, model)) * 1e4, 0) / 1e4 FROM exact)
SELECT run_id, model, row_number() OVER (PARTITION BY run_id ORDER BY roc_auc DESC NULLS LAST, model)::INT AS place,
    accuracy, roc_auc, f1, sensitivity, specificity
FROM rounded
