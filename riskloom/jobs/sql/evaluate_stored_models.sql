-- The stored models' metrics on incoming visits with a reported outcome.
WITH RECURSIVE latest AS (
    SELECT * FROM incoming_visits
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY recorded_at DESC NULLS LAST, message_id DESC) = 1
),
reports AS (
    SELECT row_id, report_id, target_2yr::INT AS label FROM outcome_reports WHERE target_2yr IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY reported_at DESC, report_id DESC) = 1
),
known AS (SELECT * FROM latest JOIN reports USING (row_id)),
cells AS (
    SELECT row_id, coalesce(ptgender, 'nan') AS gender,
        unnest(['age', 'ptgender', 'pteducat', 'adas13', 'moca', 'cdrsb', 'faq', 'apoe4_count', 'gdtotal'])
            AS feature,
        unnest([age, NULL, pteducat, adas13, moca, cdrsb, faq, apoe4_count, gdtotal]) AS cell
    FROM known
),
prepared AS (
    SELECT *,
        (CASE WHEN feature = 'ptgender' THEN coalesce(list_position(categories, gender) - 1, len(categories))
            ELSE coalesce(if(isnan(cell), NULL, cell), fill_value) END - center) / spread AS x
    FROM cells JOIN stored_features USING (feature)
),
walk AS (
    SELECT row_id, nodes.* FROM known, stored_nodes AS nodes WHERE node_no = 0
    UNION ALL
    SELECT walk.row_id, child.*
    FROM walk
    JOIN prepared USING (row_id, model_id, feature_no)
    JOIN stored_nodes AS child ON child.model_id = walk.model_id AND child.tree_no = walk.tree_no
        AND child.node_no = CASE WHEN x <= walk.threshold THEN walk.left_no ELSE walk.right_no END
    WHERE NOT walk.is_leaf
),
terms AS (
    SELECT row_id, model_id, tree_no AS term_no, leaf_value AS term FROM walk WHERE is_leaf
    UNION ALL
    SELECT row_id, model_id, feature_no, coefficient * x
    FROM prepared JOIN stored_models USING (model_id) WHERE family = 'logistic_regression'
),
scores AS (
    SELECT row_id, model_id, family,
        CASE WHEN family = 'random_forest' THEN sum(term ORDER BY term_no) / count(*)
            ELSE 1 / (1 + exp(-(intercept + sum(term ORDER BY term_no)))) END AS score,
        (score > 0.5)::INT AS prediction
    FROM terms JOIN stored_models USING (model_id) GROUP BY row_id, model_id, family, intercept
),
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY model_id, family ORDER BY score)
            + (count(*) OVER (PARTITION BY model_id, family, score) - 1) / 2 AS midrank
    FROM scores JOIN reports USING (row_id)
),
counts AS (
    SELECT model_id, family,
        count(*) FILTER (label = 0 AND prediction = 0) AS tn,
        count(*) FILTER (label = 0 AND prediction = 1) AS fp,
        count(*) FILTER (label = 1 AND prediction = 0) AS fn,
        count(*) FILTER (label = 1 AND prediction = 1) AS tp,
        sum(midrank) FILTER (label = 1) AS rank_sum
    FROM ranked GROUP BY ALL
)
SELECT model_id, family, tn, fp, fn, tp,
    (tp + tn) / (tn + fp + fn + tp) AS accuracy,
    (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (tn + fp), 0) AS roc_auc,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    coalesce(tp / nullif(tp + fn, 0), 0) AS sensitivity,
    coalesce(tn / nullif(tn + fp, 0), 0) AS specificity
FROM counts
