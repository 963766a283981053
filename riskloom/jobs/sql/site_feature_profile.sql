-- Gaps and statistics of every number feature per clinic.
WITH labelled AS (SELECT * FROM extended_visits WHERE target_2yr IN (0, 1)),
numbers AS (
    SELECT row_id, coalesce(site, 'nan') AS site, feature, if(isnan(cell), NULL, cell::DOUBLE) AS cell
    FROM labelled UNPIVOT INCLUDE NULLS (cell FOR feature IN (
        age, pteducat, apoe4, apoe4_count, adas13, moca, mmse, cdrsb, cdglobal, faq, gdtotal, sleep_grade,
        gait_speed, hippocampus, icv, field_strength, fdg, form_version, retired_item))
)
SELECT site, feature, count(*) AS total_rows, count(*) - count(cell) AS missing_rows,
    2 * missing_rows >= total_rows AS sparse, count(DISTINCT cell) AS distinct_values,
    median(cell) AS median, avg(cell) AS mean,
    CASE WHEN distinct_values = 1 THEN 0 ELSE stddev_pop(cell) END AS deviation
FROM numbers GROUP BY site, feature
