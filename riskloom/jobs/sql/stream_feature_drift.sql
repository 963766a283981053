-- Monthly statistics of each stored model's numeric inputs against its scaler.
WITH cells AS (
    SELECT date_trunc('month', sent_at)::DATE AS sent_month, feature, if(isnan(cell), NULL, cell) AS cell
    FROM (SELECT DISTINCT ON (message_id) * FROM incoming_visits)
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (age, pteducat, adas13, moca, cdrsb, faq, apoe4_count, gdtotal))
),
filled AS (
    SELECT *, coalesce(cell, fill_value) AS x
    FROM cells JOIN stored_features USING (feature) WHERE feature_role = 'numeric'
)
SELECT sent_month, model_id, feature, count(*) AS messages, count(*) - count(cell) AS missing_rows,
    avg(x) AS mean, CASE WHEN min(x) = max(x) THEN 0 ELSE stddev_pop(x) END AS deviation,
    (mean - center) / spread AS shift, deviation / spread AS spread_ratio
FROM filled GROUP BY sent_month, model_id, feature, center, spread
