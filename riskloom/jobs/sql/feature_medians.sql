-- The exact median of every number feature.
WITH labelled AS (SELECT * FROM extended_visits WHERE target_2yr IN (0, 1)),
numbers AS (
    SELECT row_id, feature, if(isnan(cell), NULL, cell::DOUBLE) AS cell
    FROM labelled UNPIVOT INCLUDE NULLS (cell FOR feature IN (
        age, pteducat, apoe4, apoe4_count, adas13, moca, mmse, cdrsb, cdglobal, faq, gdtotal, sleep_grade,
        gait_speed, hippocampus, icv, field_strength, fdg, form_version, retired_item))
)
SELECT feature, count(cell) AS present_rows, median(cell) AS median FROM numbers GROUP BY feature
