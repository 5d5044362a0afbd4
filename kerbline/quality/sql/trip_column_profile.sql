WITH cells AS (
    SELECT service_type, source_month, column_name,
           CASE WHEN isfinite(cell::DOUBLE) THEN cell::DOUBLE END AS number,
           CASE WHEN number = 0 THEN '0' WHEN number <> 0 THEN cell END AS spelling
    FROM (
        SELECT COLUMNS(* EXCLUDE (
            pickup_datetime, dropoff_datetime, duration,
            store_and_fwd_flag, dispatching_base_num, affiliated_base_number
        ))::VARCHAR
        FROM $pooled_trips
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (service_type, source_month))))
    WHERE CASE service_type
        WHEN 'FHV' THEN column_name IN ('pulocationid', 'dolocationid', 'sr_flag')
        WHEN 'Yellow' THEN column_name NOT IN ('ehail_fee', 'trip_type', 'sr_flag')
        ELSE column_name <> 'sr_flag' END
)
SELECT service_type, source_month, column_name, count(*) AS row_count, count(*) - count(number) AS null_count,
       count(DISTINCT spelling) AS distinct_count, min(number) AS min_value, max(number) AS max_value,
       count(*) FILTER (number < 0) AS negative_count
FROM cells
GROUP BY ALL
