-- Per run, the test visits that share a subject or their features with a visit outside.
WITH visits AS (
    SELECT row_id, rid, coalesce(ptgender, 'nan') AS gender,
        list_transform([age, pteducat, adas13, moca, cdrsb, faq, apoe4_count, gdtotal],
            lambda cell: coalesce(if(isnan(cell), NULL, cell), 0)) AS numbers
    FROM core_visits WHERE target_2yr IN (0, 1)
),
sized AS (
    SELECT *, count(rid) OVER (PARTITION BY rid) AS of_subject,
        count(*) OVER (PARTITION BY gender, numbers) AS alike
    FROM visits
),
tested AS (
    SELECT run_id, rid, of_subject > count(rid) OVER (PARTITION BY run_id, rid) AS leaked,
        alike > count(*) OVER (PARTITION BY run_id, gender, numbers) AS twinned
    FROM (SELECT DISTINCT run_id, row_id FROM holdout_scores) JOIN sized USING (row_id)
)
SELECT run_id, count(*) AS test_rows, count(DISTINCT rid) AS test_subjects,
    count(DISTINCT rid) FILTER (leaked) AS leaked_subjects, count(*) FILTER (leaked) AS leaked_rows,
    count(*) FILTER (twinned) AS twin_rows
FROM tested GROUP BY run_id
