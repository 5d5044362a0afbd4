WITH cells AS (
    SELECT service, file_name, generate_subscripts(fields, 1)::INTEGER AS column_no,
           lower(unnest(string_split(header_line, ','))) AS column_name, unnest(fields) AS field
    FROM $split_file_lines
    WHERE is_csv AND len(fields) = len(string_split(header_line, ','))
),
inferred AS (
    SELECT service, file_name, column_no, column_name,
           CASE WHEN bool_and(regexp_full_match(field, '-?\d+')) THEN 'bigint'
                WHEN bool_and(regexp_full_match(field, '(-?\d+(\.\d+)?)?')) THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(*) FILTER (field = '') AS empty_values
    FROM cells
    GROUP BY ALL
)
SELECT * EXCLUDE (service), count(DISTINCT inferred_type) OVER (PARTITION BY service, column_name) > 1 AS drifts
FROM inferred
