-- The text features of all visits as codes learned from the labelled ones.
WITH texts AS (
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
)
SELECT row_id,
    max(code) FILTER (feature = 'site') AS site,
    max(code) FILTER (feature = 'ptgender') AS ptgender,
    max(code) FILTER (feature = 'ptraccat') AS ptraccat,
    max(code) FILTER (feature = 'ptethcat') AS ptethcat,
    max(code) FILTER (feature = 'ptmarry') AS ptmarry,
    max(code) FILTER (feature = 'abeta') AS abeta,
    max(code) FILTER (feature = 'tau') AS tau,
    max(code) FILTER (feature = 'visit_note') AS visit_note,
    (count(*) - count(known))::INT AS unseen_features
FROM coded GROUP BY row_id
