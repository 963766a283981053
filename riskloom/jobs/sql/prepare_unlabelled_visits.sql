-- Unlabelled visits under the extended preprocessing fitted on the labelled ones.
WITH layout AS (
    SELECT column_name AS feature, column_type = 'VARCHAR' AS is_text, row_number() OVER () AS column_no
    FROM (DESCRIBE extended_visits)
),
numbers AS (
    SELECT row_id, coalesce(target_2yr IN (0, 1), false) AS fitted, feature, if(isnan(cell), NULL, cell::DOUBLE) AS cell
    FROM extended_visits UNPIVOT INCLUDE NULLS (cell FOR feature IN (
        age, pteducat, apoe4, apoe4_count, adas13, moca, mmse, cdrsb, cdglobal, faq, gdtotal, sleep_grade,
        gait_speed, hippocampus, icv, field_strength, fdg, form_version, retired_item))
),
texts AS (
    SELECT row_id, coalesce(target_2yr IN (0, 1), false) AS fitted, feature, coalesce(cell, 'nan') AS cell
    FROM extended_visits UNPIVOT INCLUDE NULLS (cell FOR feature IN (
        site, ptgender, ptraccat, ptethcat, ptmarry, abeta, tau, visit_note))
),
dictionary AS (
    SELECT feature, cell, row_number() OVER (PARTITION BY feature ORDER BY cell) - 1 AS known
    FROM texts WHERE fitted GROUP BY feature, cell
),
coded AS (
    SELECT row_id, fitted, feature, known, coalesce(known, max(known) OVER (PARTITION BY feature) + 1) AS code
    FROM texts LEFT JOIN dictionary USING (feature, cell)
),
medians AS (
    SELECT feature, median(cell) AS fill FROM numbers WHERE fitted
    GROUP BY feature HAVING 2 * count(cell) > count(*)
),
filled AS (
    SELECT row_id, fitted, feature, coalesce(cell, fill) AS x FROM numbers JOIN medians USING (feature)
    UNION ALL
    SELECT row_id, fitted, feature, code FROM coded
),
scaler AS (
    SELECT feature, (row_number() OVER (ORDER BY column_no) - 1)::INT AS feature_no,
        feature IN ('ptgender', 'apoe4', 'apoe4_count', 'ptraccat', 'ptethcat', 'ptmarry')
            OR count(DISTINCT x) BETWEEN 2 AND 5 AS unscaled,
        favg(x) AS mean, CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS scale
    FROM filled JOIN layout USING (feature) WHERE fitted GROUP BY feature, column_no
)
SELECT row_id, feature, feature_no, CASE WHEN unscaled THEN x ELSE (x - mean) / scale END AS value
FROM filled JOIN scaler USING (feature) WHERE NOT fitted
