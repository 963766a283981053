-- Every text feature's distinct values with their codes.
WITH labelled AS (SELECT * FROM extended_visits WHERE target_2yr IN (0, 1)),
texts AS (
    SELECT row_id, feature, coalesce(cell, 'nan') AS cell
    FROM labelled UNPIVOT INCLUDE NULLS (cell FOR feature IN (
        site, ptgender, ptraccat, ptethcat, ptmarry, abeta, tau, visit_note))
)
SELECT feature, row_number() OVER (PARTITION BY feature ORDER BY cell) - 1 AS code,
    cell AS text_value, count(*) AS row_count
FROM texts GROUP BY feature, cell
