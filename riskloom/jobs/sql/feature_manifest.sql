-- What becomes of each column of the wide export.
WITH labelled AS (SELECT * FROM extended_visits WHERE target_2yr IN (0, 1)),
layout AS (
    SELECT column_name AS feature, column_type = 'VARCHAR' AS is_text, row_number() OVER () AS column_no
    FROM (DESCRIBE extended_visits)
),
numbers AS (
    SELECT row_id, feature, if(isnan(cell), NULL, cell::DOUBLE) AS cell
    FROM labelled UNPIVOT INCLUDE NULLS (cell FOR feature IN (
        age, pteducat, apoe4, apoe4_count, adas13, moca, mmse, cdrsb, cdglobal, faq, gdtotal, sleep_grade,
        gait_speed, hippocampus, icv, field_strength, fdg, form_version, retired_item))
),
texts AS (
    SELECT row_id, feature, coalesce(cell, 'nan') AS cell
    FROM labelled UNPIVOT INCLUDE NULLS (cell FOR feature IN (
        site, ptgender, ptraccat, ptethcat, ptmarry, abeta, tau, visit_note))
),
medians AS (SELECT feature, median(cell) AS fill FROM numbers GROUP BY feature HAVING 2 * count(cell) > count(*)),
kept AS (
    SELECT feature, count(DISTINCT coalesce(cell, fill)) AS distinct_values
    FROM numbers JOIN medians USING (feature) GROUP BY feature
    UNION ALL
    SELECT feature, count(DISTINCT cell) FROM texts GROUP BY feature
)
SELECT feature AS column_name,
    CASE
        WHEN feature = 'target_2yr' THEN 'target'
        WHEN distinct_values IS NULL AND feature IN (SELECT feature FROM numbers) THEN 'sparse'
        WHEN distinct_values IS NULL THEN 'dropped'
        WHEN feature IN ('ptgender', 'apoe4', 'apoe4_count', 'ptraccat', 'ptethcat', 'ptmarry')
            OR distinct_values BETWEEN 2 AND 5 THEN 'categorical'
        ELSE 'numeric'
    END AS fate,
    is_text,
    CASE WHEN distinct_values > 0 THEN count(distinct_values) OVER (ORDER BY column_no) - 1 END::INT AS feature_no,
    distinct_values
FROM layout LEFT JOIN kept USING (feature) WHERE feature <> 'row_id'
