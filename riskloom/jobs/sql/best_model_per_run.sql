-- Every run's winner and runner-up.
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
competing AS (
    SELECT run_id, model,
        round_even((rank_sum - (tp + fn) * (tp + fn + 1) / 2) / ((tp + fn) * (tn + fp)) * 1e4, 0) / 1e4 AS roc_auc
    FROM counts WHERE tp + fn > 0 AND tn + fp > 0
)
SELECT run_id, model AS winner, roc_auc, lead(model) OVER best_first AS runner_up,
    lead(roc_auc) OVER best_first AS runner_up_auc, count(*) OVER (PARTITION BY run_id)::INT AS models_compared,
    model IN ('random_forest', 'gradient_boosting', 'cost_sensitive_boosting', 'histogram_boosting') AS explainable
FROM competing
WINDOW best_first AS (PARTITION BY run_id ORDER BY roc_auc DESC, model)
QUALIFY row_number() OVER best_first = 1
