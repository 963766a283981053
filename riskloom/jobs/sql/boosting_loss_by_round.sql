-- Each stored booster's loss on the labelled visits after every tree.
WITH RECURSIVE labelled AS (SELECT * FROM core_visits WHERE target_2yr IN (0, 1)),
cells AS (
    SELECT row_id, coalesce(ptgender, 'nan') AS gender,
        unnest(['age', 'ptgender', 'pteducat', 'adas13', 'moca', 'cdrsb', 'faq', 'apoe4_count', 'gdtotal'])
            AS feature,
        unnest([age, NULL, pteducat, adas13, moca, cdrsb, faq, apoe4_count, gdtotal]) AS cell
    FROM labelled
),
prepared AS (
    SELECT *,
        (CASE WHEN feature = 'ptgender' THEN coalesce(list_position(categories, gender) - 1, len(categories))
            ELSE coalesce(if(isnan(cell), NULL, cell), fill_value) END - center) / spread AS x
    FROM cells JOIN stored_features USING (feature)
),
walk AS (
    SELECT row_id, nodes.* FROM labelled, stored_nodes AS nodes WHERE node_no = 0
    UNION ALL
    SELECT walk.row_id, child.*
    FROM walk
    JOIN prepared USING (row_id, model_id, feature_no)
    JOIN stored_nodes AS child ON child.model_id = walk.model_id AND child.tree_no = walk.tree_no
        AND child.node_no = CASE WHEN x <= walk.threshold THEN walk.left_no ELSE walk.right_no END
    WHERE NOT walk.is_leaf
),
steps AS (
    SELECT row_id, model_id, tree_no, leaf_value AS step FROM walk WHERE is_leaf
    UNION ALL
    SELECT row_id, model_id, -1, intercept FROM labelled, stored_models
),
staged AS (
    SELECT row_id, model_id, (row_number() OVER so_far - 1)::INT AS trees_used,
        1 / (1 + exp(-sum(step) OVER so_far)) AS probability
    FROM steps JOIN stored_models USING (model_id) WHERE family = 'gradient_boosting'
    WINDOW so_far AS (PARTITION BY row_id, model_id ORDER BY tree_no)
)
SELECT model_id, trees_used, avg(-ln(if(target_2yr = 1, probability, 1 - probability))) AS log_loss,
    count(*) FILTER ((probability > 0.5) = (target_2yr = 1)) AS correct_rows,
    row_number() OVER (PARTITION BY model_id ORDER BY log_loss, trees_used) = 1 AS is_best
FROM staged JOIN labelled USING (row_id) GROUP BY model_id, trees_used
