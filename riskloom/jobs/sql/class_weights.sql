-- Balanced and cost-sensitive weights of the labelled visits.
SELECT row_id, label,
    count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS balanced_weight,
    CASE WHEN label = 1 THEN sum(1 - label) OVER () / sum(label) OVER () ELSE 1 END AS cost_weight
FROM (SELECT row_id, target_2yr::INT AS label FROM core_visits WHERE target_2yr IN (0, 1))
