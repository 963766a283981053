-- The sound lines of all accepted files as one typed table.
WITH split AS (
    SELECT file_id, line_no, trim(line_text, ' ') = '' AS blank,
        CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') THEN list_transform(
            regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1),
            lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        ) END AS fields
    FROM (
        SELECT * REPLACE (if(line_no = 1 AND line_text[1] = chr(65279), line_text[2:], line_text) AS line_text)
        FROM export_lines
    )
),
files AS (
    SELECT file_id, coalesce(any_value(fields) FILTER (line_no = 1 AND NOT blank), []) AS header
    FROM split GROUP BY file_id
),
lines AS (
    SELECT *, NOT blank AND coalesce(len(fields) <= len(header), false) AS sound
    FROM split JOIN files USING (file_id) WHERE line_no > 1
),
named AS (
    SELECT *, unnest(
        ['rid', 'viscode', 'examdate', 'diagnosis', 'age', 'ptgender', 'pteducat', 'adas13', 'moca', 'cdrsb',
        'faq', 'apoe4_count', 'gdtotal', 'target_1yr', 'target_2yr', 'target_3yr', 'target_5yr']) AS name
    FROM lines WHERE sound AND list_contains(header, 'target_2yr')
),
cells AS (
    SELECT file_id, line_no, name, fields[list_position(header, name)] AS field,
        coalesce(field, '') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
            '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS missing,
        CASE WHEN regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(field AS DOUBLE)) THEN TRY_CAST(field AS DOUBLE) END AS number,
        CASE WHEN regexp_full_match(field, ' *[+-]?[0-9]+ *') THEN TRY_CAST(field AS BIGINT) END AS whole
    FROM named
)
SELECT file_id, line_no,
    max(whole) FILTER (name = 'rid') AS rid,
    max(field) FILTER (name = 'viscode' AND NOT missing) AS viscode,
    max(field) FILTER (name = 'examdate' AND NOT missing) AS examdate,
    max(field) FILTER (name = 'diagnosis' AND NOT missing) AS diagnosis,
    max(number) FILTER (name = 'age') AS age,
    max(field) FILTER (name = 'ptgender' AND NOT missing) AS ptgender,
    max(number) FILTER (name = 'pteducat') AS pteducat,
    max(number) FILTER (name = 'adas13') AS adas13,
    max(number) FILTER (name = 'moca') AS moca,
    max(number) FILTER (name = 'cdrsb') AS cdrsb,
    max(number) FILTER (name = 'faq') AS faq,
    max(number) FILTER (name = 'apoe4_count') AS apoe4_count,
    max(number) FILTER (name = 'gdtotal') AS gdtotal,
    max(number) FILTER (name = 'target_1yr') AS target_1yr,
    max(number) FILTER (name = 'target_2yr') AS target_2yr,
    max(number) FILTER (name = 'target_3yr') AS target_3yr,
    max(number) FILTER (name = 'target_5yr') AS target_5yr
FROM cells GROUP BY file_id, line_no
