-- Every exported visit with its current label.
WITH reports AS (
    SELECT row_id, report_id, target_2yr::INT AS label FROM outcome_reports WHERE target_2yr IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY reported_at DESC, report_id DESC) = 1
),
exported AS (SELECT row_id, CASE WHEN target_2yr IN (0, 1) THEN target_2yr::INT END AS export_label FROM core_visits)
SELECT row_id, export_label, coalesce(reports.label, export_label) AS label, report_id,
    CASE WHEN export_label IS NULL THEN if(report_id IS NULL, 'unlabelled', 'added')
        WHEN reports.label <> export_label THEN 'changed' ELSE 'same' END AS status
FROM exported LEFT JOIN reports USING (row_id)
