-- Kept and dropped visits, and their class balance, per clinic and outcome horizon.
WITH outcomes AS (
    SELECT coalesce(site, 'nan') AS site, unnest([1, 2, 3, 5]) AS horizon_years,
        unnest([target_1yr, target_2yr, target_3yr, target_5yr]) AS target
    FROM extended_visits
),
counts AS (
    SELECT site, horizon_years, count(*) AS n,
        count(*) FILTER (target = 0) AS negatives, count(*) FILTER (target = 1) AS positives
    FROM outcomes GROUP BY ALL
)
SELECT site, horizon_years, negatives + positives AS kept_rows, n - kept_rows AS dropped_rows,
    negatives, positives,
    positives / nullif(kept_rows, 0) AS positive_share, negatives / nullif(positives, 0) AS positive_weight
FROM counts
