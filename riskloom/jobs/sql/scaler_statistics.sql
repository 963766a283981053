-- Mean and scale of the zero-filled basic features over all labelled visits.
WITH cells AS (
    SELECT
        unnest(['age', 'ptgender', 'pteducat', 'adas13', 'moca', 'cdrsb', 'faq', 'apoe4_count', 'gdtotal'])
            AS feature,
        unnest(range(9))::INT AS feature_no,
        unnest([age, NULL, pteducat, adas13, moca, cdrsb, faq, NULL, gdtotal]) AS cell
    FROM core_visits WHERE target_2yr IN (0, 1)
),
filled AS (
    SELECT *, if(feature IN ('ptgender', 'apoe4_count'), 'categorical', 'numeric') AS feature_role,
        CASE WHEN feature_role = 'numeric' THEN coalesce(if(isnan(cell), NULL, cell), 0) END AS x
    FROM cells
)
SELECT feature, feature_no, feature_role, count(*) AS fitted_rows, avg(x) AS mean,
    CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS scale
FROM filled GROUP BY ALL
