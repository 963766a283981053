-- Gaps per feature, with the sparse features marked and the ten worst ranked.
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
gaps AS (
    SELECT feature, count(*) AS n, count(*) - count(cell) AS raw_missing, raw_missing AS missing_rows
    FROM numbers GROUP BY feature
    UNION ALL
    SELECT feature, count(*), count(*) - count(cell), 0
    FROM labelled UNPIVOT INCLUDE NULLS (cell FOR feature IN (
        site, ptgender, ptraccat, ptethcat, ptmarry, abeta, tau, visit_note))
    GROUP BY feature
),
placed AS (
    SELECT *, row_number() OVER (ORDER BY missing_rows DESC, column_no) AS place
    FROM gaps JOIN layout USING (feature)
)
SELECT feature, raw_missing, missing_rows, 100 * missing_rows / n AS missing_pct,
    2 * missing_rows >= n AS sparse, CASE WHEN sparse THEN 0 ELSE missing_rows END AS cells_to_fill,
    CASE WHEN missing_rows > 0 AND place <= 10 THEN place::INT END AS top_place
FROM placed
