-- The number features with gaps filled by medians; sparse ones are null.
WITH labelled AS (SELECT * FROM extended_visits WHERE target_2yr IN (0, 1)),
numbers AS (
    SELECT row_id, feature, if(isnan(cell), NULL, cell::DOUBLE) AS cell
    FROM labelled UNPIVOT INCLUDE NULLS (cell FOR feature IN (
        age, pteducat, apoe4, apoe4_count, adas13, moca, mmse, cdrsb, cdglobal, faq, gdtotal, sleep_grade,
        gait_speed, hippocampus, icv, field_strength, fdg, form_version, retired_item))
),
medians AS (SELECT feature, median(cell) AS fill FROM numbers GROUP BY feature HAVING 2 * count(cell) > count(*)),
filled AS (SELECT row_id, feature, cell, coalesce(cell, fill) AS x FROM numbers JOIN medians USING (feature))
SELECT row_id,
    max(x) FILTER (feature = 'age') AS age,
    max(x) FILTER (feature = 'pteducat') AS pteducat,
    max(x) FILTER (feature = 'apoe4') AS apoe4,
    max(x) FILTER (feature = 'apoe4_count') AS apoe4_count,
    max(x) FILTER (feature = 'adas13') AS adas13,
    max(x) FILTER (feature = 'moca') AS moca,
    max(x) FILTER (feature = 'mmse') AS mmse,
    max(x) FILTER (feature = 'cdrsb') AS cdrsb,
    max(x) FILTER (feature = 'cdglobal') AS cdglobal,
    max(x) FILTER (feature = 'faq') AS faq,
    max(x) FILTER (feature = 'gdtotal') AS gdtotal,
    max(x) FILTER (feature = 'sleep_grade') AS sleep_grade,
    max(x) FILTER (feature = 'gait_speed') AS gait_speed,
    max(x) FILTER (feature = 'hippocampus') AS hippocampus,
    max(x) FILTER (feature = 'icv') AS icv,
    max(x) FILTER (feature = 'field_strength') AS field_strength,
    max(x) FILTER (feature = 'fdg') AS fdg,
    max(x) FILTER (feature = 'form_version') AS form_version,
    max(x) FILTER (feature = 'retired_item') AS retired_item,
    (count(x) - count(cell))::INT AS filled_cells
FROM (SELECT row_id FROM labelled) LEFT JOIN filled USING (row_id) GROUP BY row_id
