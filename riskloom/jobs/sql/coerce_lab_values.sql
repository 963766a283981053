-- Lab readings as numbers, with unreadable ones missing.
WITH parsed AS (
    SELECT row_id, [abeta, tau] AS readings,
        list_transform(readings, lambda text: CASE
            WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE) END) AS numbers
    FROM extended_visits
)
SELECT row_id, numbers[1] AS abeta, numbers[2] AS tau,
    (list_count(readings) - list_count(numbers))::INT AS failed_fields
FROM parsed
