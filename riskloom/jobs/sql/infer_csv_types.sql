-- The type of every column of every uploaded file.
WITH split AS (
    SELECT file_id, line_no, trim(line_text, ' ') = '' AS blank,
        CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') THEN list_transform(
            regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1),
            lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        ) END AS fields
    FROM export_lines
),
files AS (
    SELECT file_id, coalesce(any_value(fields) FILTER (line_no = 1 AND NOT blank), []) AS header
    FROM split GROUP BY file_id
),
lines AS (
    SELECT *, NOT blank AND coalesce(len(fields) <= len(header), false) AS sound
    FROM split JOIN files USING (file_id) WHERE line_no > 1
),
headings AS (SELECT file_id, unnest(range(len(header)))::INT AS column_no, unnest(header) AS column_name FROM files),
cells AS (
    SELECT file_id, column_no, column_name, sound, fields[column_no + 1] AS field,
        coalesce(field, '') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
            '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS missing,
        CASE WHEN regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(field AS DOUBLE)) THEN TRY_CAST(field AS DOUBLE) END AS number,
        CASE WHEN regexp_full_match(field, ' *[+-]?[0-9]+ *') THEN TRY_CAST(field AS BIGINT) END AS whole
    FROM headings LEFT JOIN (SELECT * FROM lines WHERE sound) USING (file_id)
)
SELECT file_id, column_no, column_name, count(sound) AS data_rows,
    count(sound) FILTER (missing) AS missing_rows,
    count(sound) FILTER (NOT missing AND number IS NULL) AS text_rows,
    CASE WHEN text_rows > 0 OR data_rows = 0 THEN 'string'
        WHEN count(whole) = data_rows THEN 'bigint' ELSE 'double' END AS inferred_type
FROM cells GROUP BY file_id, column_no, column_name
