WITH dated AS (
    SELECT *, try_strptime(source_month, '%Y-%m')::DATE AS month,
           file_name LIKE '%.csv' OR file_name LIKE '%.csv.gz' AS is_csv
    FROM trip_files
),
calendar AS (
    SELECT service, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM dated
    GROUP BY service
),
months AS (
    SELECT service, month, count(file_name) AS received, count(DISTINCT file_name) FILTER (is_csv) AS files,
           count(*) FILTER (is_csv AND line_text <> '') AS lines
    FROM calendar
    LEFT JOIN dated USING (service, month)
    LEFT JOIN trip_file_lines USING (file_name)
    GROUP BY ALL
)
SELECT * EXCLUDE (received), lag(lines) OVER (PARTITION BY service ORDER BY month) AS previous_lines,
       CASE WHEN received = 0 THEN 'missing' WHEN files = 0 THEN 'broken' WHEN lines = 0 THEN 'empty'
            WHEN 2 * lines < previous_lines THEN 'thin' ELSE 'ok' END AS state
FROM months
