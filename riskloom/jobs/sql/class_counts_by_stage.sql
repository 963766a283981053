-- Rows, class counts and features at each stage of both training runs.
WITH labelled AS (SELECT * FROM extended_visits WHERE target_2yr IN (0, 1)),
numbers AS (
    SELECT row_id, feature, if(isnan(cell), NULL, cell::DOUBLE) AS cell
    FROM labelled UNPIVOT INCLUDE NULLS (cell FOR feature IN (
        age, pteducat, apoe4, apoe4_count, adas13, moca, mmse, cdrsb, cdglobal, faq, gdtotal, sleep_grade,
        gait_speed, hippocampus, icv, field_strength, fdg, form_version, retired_item))
),
sparse AS (SELECT feature FROM numbers GROUP BY feature HAVING 2 * count(cell) <= count(*)),
loaded AS (
    SELECT preset, features, dropped, count(*) AS n,
        count(*) FILTER (target_2yr = 0) AS n0, count(*) FILTER (target_2yr = 1) AS n1
    FROM (
        SELECT 'basic' AS preset, 9 AS features, 0 AS dropped, target_2yr FROM core_visits
        UNION ALL
        SELECT 'extended', 27, (SELECT count(*) FROM sparse), target_2yr FROM extended_visits
    ) GROUP BY ALL
),
quotas AS (
    SELECT *, n0 + n1 AS m, m - (m + 4) // 5 AS t,
        t * n1 // m + (t * n1 % m > t * n0 % m)::INT AS t1, t - t1 AS t0
    FROM loaded
)
SELECT preset, stage, total_rows, negatives, positives, feature_count::INT AS feature_count
FROM quotas, LATERAL (VALUES
    ('loaded', n, n0, n1, features),
    ('labelled', m, n0, n1, features),
    ('train', t, t0, t1, features - dropped),
    ('test', m - t, n0 - t0, n1 - t1, features - dropped),
    ('balanced', 2 * greatest(t0, t1), greatest(t0, t1), greatest(t0, t1), features - dropped)
) AS stages(stage, total_rows, negatives, positives, feature_count)
