-- Every logged model's cut-off with the greatest sensitivity plus specificity.
WITH usable AS (
    SELECT * FROM holdout_scores
    WHERE label IN (0, 1) AND prediction IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)
),
points AS (
    SELECT run_id, model, row_number() OVER downwards AS point_no, score AS threshold,
        sum(sum(label)) OVER downwards::BIGINT AS tp, sum(sum(1 - label)) OVER downwards::BIGINT AS fp,
        sum(sum(label)) OVER whole::BIGINT AS positives, sum(sum(1 - label)) OVER whole::BIGINT AS negatives
    FROM usable GROUP BY run_id, model, score
    WINDOW whole AS (PARTITION BY run_id, model), downwards AS (PARTITION BY run_id, model ORDER BY score DESC)
)
SELECT run_id, model, threshold, negatives - fp AS tn, fp, positives - tp AS fn, tp,
    tp / positives AS sensitivity, tn / negatives AS specificity
FROM points WHERE positives > 0 AND negatives > 0
QUALIFY row_number() OVER (
    PARTITION BY run_id, model ORDER BY tp * negatives + tn * positives DESC, threshold DESC) = 1
