-- The core export with the newest message of every incoming visit merged in.
WITH latest AS (
    SELECT * FROM incoming_visits
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY recorded_at DESC NULLS LAST, message_id DESC) = 1
),
merged AS (
    SELECT latest.*, if(core_visits.row_id IS NULL, 'inserted', 'updated') AS action, target_2yr
    FROM latest LEFT JOIN core_visits ON latest.row_id = core_visits.row_id
    UNION ALL BY NAME
    SELECT *, 'kept' AS action FROM core_visits ANTI JOIN latest USING (row_id)
)
SELECT row_id, action, message_id, rid, viscode, examdate, diagnosis,
    if(isnan(age), NULL, age) AS age,
    ptgender,
    if(isnan(pteducat), NULL, pteducat) AS pteducat,
    if(isnan(adas13), NULL, adas13) AS adas13,
    if(isnan(moca), NULL, moca) AS moca,
    if(isnan(cdrsb), NULL, cdrsb) AS cdrsb,
    if(isnan(faq), NULL, faq) AS faq,
    if(isnan(apoe4_count), NULL, apoe4_count) AS apoe4_count,
    if(isnan(gdtotal), NULL, gdtotal) AS gdtotal,
    if(isnan(target_2yr), NULL, target_2yr) AS target_2yr
FROM merged
