-- Every model family's metrics per clinic, gender and race.
WITH usable AS (
    SELECT * FROM holdout_scores
    WHERE label IN (0, 1) AND prediction IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)
),
members AS (
    SELECT model, label, prediction, score, unnest(['site', 'ptgender', 'ptraccat']) AS dimension,
        unnest([coalesce(site, 'nan'), coalesce(ptgender, 'nan'), coalesce(ptraccat, 'nan')]) AS subgroup
    FROM usable JOIN extended_visits USING (row_id)
),
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY model, dimension, subgroup ORDER BY score)
            + (count(*) OVER (PARTITION BY model, dimension, subgroup, score) - 1) / 2 AS midrank
    FROM members
),
counts AS (
    SELECT model, dimension, subgroup,
        count(*) FILTER (label = 0 AND prediction = 0) AS tn,
        count(*) FILTER (label = 0 AND prediction = 1) AS fp,
        count(*) FILTER (label = 1 AND prediction = 0) AS fn,
        count(*) FILTER (label = 1 AND prediction = 1) AS tp,
        sum(midrank) FILTER (label = 1) AS rank_sum
    FROM ranked GROUP BY ALL
)
SELECT model, dimension, subgroup, tn, fp, fn, tp,
    (tp + tn) / (tn + fp + fn + tp) AS accuracy,
    (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (tn + fp), 0) AS roc_auc,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    coalesce(tp / nullif(tp + fn, 0), 0) AS sensitivity,
    coalesce(tn / nullif(tn + fp, 0), 0) AS specificity
FROM counts
