-- Every feature's distinct values, and the rows holding its commonest one.
WITH labelled AS (SELECT * FROM extended_visits WHERE target_2yr IN (0, 1)),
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
counts AS (
    SELECT feature, count(cell) AS n FROM numbers GROUP BY feature, cell
    UNION ALL
    SELECT feature, count(cell) FROM texts GROUP BY feature, cell
)
SELECT feature, count(*) FILTER (n > 0) AS distinct_values, max(n) AS commonest_rows FROM counts GROUP BY feature
