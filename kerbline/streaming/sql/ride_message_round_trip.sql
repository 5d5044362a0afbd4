SELECT NULL::VARCHAR AS msg_key,
       nullif(trim(dispatching_base_num, blanks), '') AS dispatching_base_num,
       date_trunc('millisecond', pickup_datetime) AT TIME ZONE 'UTC' AS pickup_datetime,
       date_trunc('millisecond', dropoff_datetime) AT TIME ZONE 'UTC' AS dropoff_datetime,
       TRY_CAST(pulocationid AS INTEGER) AS pulocationid,
       TRY_CAST(dolocationid AS INTEGER) AS dolocationid,
       if(isfinite(sr_flag), sr_flag, NULL) AS sr_flag,
       nullif(trim(affiliated_base_number, blanks), '') AS affiliated_base_number
FROM (SELECT *, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS blanks FROM fhv_trips)
