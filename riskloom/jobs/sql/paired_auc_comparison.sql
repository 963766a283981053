-- Both ROC-AUCs of each two models in a run, with the standard error of their difference.
WITH usable AS (
    SELECT * FROM holdout_scores
    WHERE label IN (0, 1) AND prediction IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)
),
once AS (SELECT DISTINCT run_id, model, row_id, label, score FROM usable),
shared AS (
    SELECT run_id, a.model AS model_a, b.model AS model_b, row_id, label,
        unnest([1, -1]) AS side, unnest([a.score, b.score]) AS score
    FROM once AS a JOIN once AS b USING (run_id, row_id, label) WHERE a.model < b.model
),
placed AS (
    SELECT *, CASE WHEN label = 1
        THEN (sum(1 - label) OVER (pair ORDER BY score) - sum(1 - label) OVER tied / 2) / sum(1 - label) OVER pair
        ELSE (sum(label) OVER (pair ORDER BY score DESC) - sum(label) OVER tied / 2) / sum(label) OVER pair
        END AS placement
    FROM shared
    WINDOW pair AS (PARTITION BY run_id, model_a, model_b, side),
        tied AS (PARTITION BY run_id, model_a, model_b, side, score)
    QUALIFY sum(label) OVER pair >= 2 AND sum(1 - label) OVER pair >= 2
),
visits AS (
    SELECT run_id, model_a, model_b, row_id, label,
        max(placement) FILTER (side = 1) AS a, max(placement) FILTER (side = -1) AS b
    FROM placed GROUP BY ALL
),
compared AS (
    SELECT run_id, model_a, model_b,
        count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
        avg(a) FILTER (label = 1) AS auc_a, avg(b) FILTER (label = 1) AS auc_b,
        sqrt(var_samp(a - b) FILTER (label = 1) / positives + var_samp(a - b) FILTER (label = 0) / negatives)
            AS std_error
    FROM visits GROUP BY run_id, model_a, model_b
)
SELECT * REPLACE (if(std_error < 1e-9, 0, std_error) AS std_error) FROM compared
