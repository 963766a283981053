-- Each stored model's score for the newest version of every incoming visit.
WITH RECURSIVE latest AS (
    SELECT * FROM incoming_visits
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY recorded_at DESC NULLS LAST, message_id DESC) = 1
),
cells AS (
    SELECT row_id, coalesce(ptgender, 'nan') AS gender,
        unnest(['age', 'ptgender', 'pteducat', 'adas13', 'moca', 'cdrsb', 'faq', 'apoe4_count', 'gdtotal'])
            AS feature,
        unnest([age, NULL, pteducat, adas13, moca, cdrsb, faq, apoe4_count, gdtotal]) AS cell
    FROM latest
),
prepared AS (
    SELECT *,
        (CASE WHEN feature = 'ptgender' THEN coalesce(list_position(categories, gender) - 1, len(categories))
            ELSE coalesce(if(isnan(cell), NULL, cell), fill_value) END - center) / spread AS x
    FROM cells JOIN stored_features USING (feature)
),
walk AS (
    SELECT row_id, nodes.* FROM latest, stored_nodes AS nodes WHERE node_no = 0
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
)
SELECT row_id, model_id, message_id, score, prediction FROM scores JOIN latest USING (row_id)
