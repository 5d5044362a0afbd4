-- Every non-empty line with the reason why it cannot be loaded, if any.
-- A layout has a letter per field: w for a whole number, t for a time, n for a number, s for text.
WITH laid_out AS (
    SELECT *,
           CASE WHEN service = 'green' THEN 'wttswwwnnnnnnnnnnwwn'
                WHEN service = 'yellow' THEN 'wttswwwnnnnnnnnnwn'
                WHEN service IN ('fhv', 'fhvhv') THEN 'sttwwns' END AS layout
    FROM $split_file_lines
    WHERE line_text <> ''
),
checked AS (
    SELECT *,
           list_position(list_transform(fields, lambda field, position: field = '' OR CASE layout[position]
               WHEN 'w' THEN regexp_full_match(field, '-?\d+(\.0)?')
                   AND TRY_CAST(split_part(field, '.', 1) AS BIGINT) IS NOT NULL
               WHEN 'n' THEN regexp_full_match(field, '-?\d+(\.\d+)?')
               WHEN 't' THEN strftime(TRY_CAST(field AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS NOT DISTINCT FROM field
               ELSE true END), false) AS misfit
    FROM laid_out
)
SELECT *,
       CASE WHEN NOT is_csv OR layout IS NULL THEN 'bad_file'
            WHEN lower(line_text) = lower(header_line) THEN 'header'
            WHEN len(fields) <> len(layout) THEN 'field_count'
            WHEN misfit IS NOT NULL THEN 'bad_value' END AS reason
FROM checked
