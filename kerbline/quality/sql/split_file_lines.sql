-- Every line with its file's description and its unquoted fields.
SELECT *,
       coalesce(file_name LIKE '%.csv' OR file_name LIKE '%.csv.gz', false) AND service IS NOT NULL AS is_csv,
       [
           if(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field)
           FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
       ] AS fields
FROM trip_file_lines
LEFT JOIN trip_files USING (file_name)
