-- Every core visit as each stored model's inputs.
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
)
SELECT row_id, model_id,
    max(x) FILTER (feature = 'age') AS age,
    max(x) FILTER (feature = 'ptgender') AS ptgender,
    max(x) FILTER (feature = 'pteducat') AS pteducat,
    max(x) FILTER (feature = 'adas13') AS adas13,
    max(x) FILTER (feature = 'moca') AS moca,
    max(x) FILTER (feature = 'cdrsb') AS cdrsb,
    max(x) FILTER (feature = 'faq') AS faq,
    max(x) FILTER (feature = 'apoe4_count') AS apoe4_count,
    max(x) FILTER (feature = 'gdtotal') AS gdtotal,
    bool_or(feature = 'ptgender' AND NOT list_contains(categories, gender)) AS unseen_text,
    count(*) FILTER (feature <> 'ptgender' AND if(isnan(cell), NULL, cell) IS NULL)::INT AS filled_cells
FROM prepared GROUP BY row_id, model_id
