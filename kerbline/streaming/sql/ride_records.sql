-- The records of the rides topic with their seven fields and their normalised base.
SELECT * EXCLUDE (fields, times, integers),
       fields[1] AS dispatching_base_num,
       times[2] AS pickup_datetime,
       times[3] AS dropoff_datetime,
       TRY_CAST(integers[4] AS INTEGER) AS pulocationid,
       TRY_CAST(integers[5] AS INTEGER) AS dolocationid,
       CASE WHEN isfinite(TRY_CAST(fields[6] AS DOUBLE)) THEN TRY_CAST(fields[6] AS DOUBLE) END AS sr_flag,
       fields[7] AS affiliated_base_number,
       nullif(upper(trim(fields[1], ' ')), '') AS base_number
FROM $split_records
WHERE topic = 'rides'
