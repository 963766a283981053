-- The labelled core visits with text coded and gaps set to zero.
SELECT row_id, target_2yr::INT AS label,
    coalesce(if(isnan(age), NULL, age), 0) AS age,
    dense_rank() OVER (ORDER BY coalesce(ptgender, 'nan')) - 1 AS ptgender,
    coalesce(if(isnan(pteducat), NULL, pteducat), 0) AS pteducat,
    coalesce(if(isnan(adas13), NULL, adas13), 0) AS adas13,
    coalesce(if(isnan(moca), NULL, moca), 0) AS moca,
    coalesce(if(isnan(cdrsb), NULL, cdrsb), 0) AS cdrsb,
    coalesce(if(isnan(faq), NULL, faq), 0) AS faq,
    coalesce(if(isnan(apoe4_count), NULL, apoe4_count), 0) AS apoe4_count,
    coalesce(if(isnan(gdtotal), NULL, gdtotal), 0) AS gdtotal
FROM core_visits WHERE target_2yr IN (0, 1)
