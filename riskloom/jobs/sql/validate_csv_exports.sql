-- Per uploaded file: header findings and its lines by kind.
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
targets AS (
    SELECT file_id, blank, sound, fields[list_position(header, 'target_2yr')] AS field,
        coalesce(field, '') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
            '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS missing,
        CASE WHEN regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(field AS DOUBLE)) THEN TRY_CAST(field AS DOUBLE) END AS target
    FROM lines
),
expected AS (
    SELECT
        ['rid', 'viscode', 'examdate', 'diagnosis', 'age', 'ptgender', 'pteducat', 'adas13', 'moca', 'cdrsb',
        'faq', 'apoe4_count', 'gdtotal', 'target_1yr', 'target_2yr', 'target_3yr', 'target_5yr'] AS usual
)
SELECT file_id, list_contains(header, 'target_2yr') AS has_target,
    coalesce(array_to_string(list_filter(usual[5:13], lambda name: NOT list_contains(header, name)), ','), '')
        AS absent_features,
    (len(header) - len(list_intersect(usual, header)))::INT AS extra_columns,
    count(*) FILTER (blank) AS blank_lines,
    count(*) FILTER (NOT blank AND NOT sound) AS broken_lines,
    count(*) FILTER (sound AND missing) AS unlabelled_rows,
    count(*) FILTER (sound AND target = 0) AS negatives,
    count(*) FILTER (sound AND target = 1) AS positives,
    count(*) FILTER (sound) - unlabelled_rows - negatives - positives AS bad_label_rows
FROM expected, files LEFT JOIN targets USING (file_id) GROUP BY file_id, header, usual
