-- Every core visit's Shapley values under each stored linear model.
WITH cells AS (
    SELECT row_id, coalesce(ptgender, 'nan') AS gender,
        unnest(['age', 'ptgender', 'pteducat', 'adas13', 'moca', 'cdrsb', 'faq', 'apoe4_count', 'gdtotal'])
            AS feature,
        unnest([age, NULL, pteducat, adas13, moca, cdrsb, faq, apoe4_count, gdtotal]) AS cell
    FROM core_visits
),
prepared AS (
    SELECT *,
        (CASE WHEN feature = 'ptgender' THEN coalesce(list_position(categories, gender) - 1, len(categories))
            ELSE coalesce(if(isnan(cell), NULL, cell), fill_value) END - center) / spread AS x
    FROM cells JOIN stored_features USING (feature)
),
centred AS (
    SELECT *, avg(x) OVER (PARTITION BY model_id, feature) AS mean
    FROM prepared JOIN stored_models USING (model_id) WHERE family = 'logistic_regression'
)
SELECT model_id, row_id, feature, x AS value, coefficient * (x - mean) AS shap,
    intercept + sum(coefficient * mean) OVER (PARTITION BY model_id, row_id) AS base_value
FROM centred
