-- Each visit's newest features with its newest reported label.
WITH latest AS (
    SELECT * FROM incoming_visits
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY recorded_at DESC NULLS LAST, message_id DESC) = 1
),
reports AS (
    SELECT row_id, report_id, target_2yr::INT AS label FROM outcome_reports WHERE target_2yr IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT row_id, message_id, report_id, label,
    if(isnan(age), NULL, age) AS age,
    ptgender,
    if(isnan(pteducat), NULL, pteducat) AS pteducat,
    if(isnan(adas13), NULL, adas13) AS adas13,
    if(isnan(moca), NULL, moca) AS moca,
    if(isnan(cdrsb), NULL, cdrsb) AS cdrsb,
    if(isnan(faq), NULL, faq) AS faq,
    if(isnan(apoe4_count), NULL, apoe4_count) AS apoe4_count,
    if(isnan(gdtotal), NULL, gdtotal) AS gdtotal
FROM latest JOIN reports USING (row_id)
