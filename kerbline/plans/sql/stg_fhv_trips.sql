SELECT md5(coalesce('=' || dispatching_base_num, '') || '|' || coalesce('=' || pickup_datetime, '')) AS tripid,
       affiliated_base_number,
       dispatching_base_num,
       dolocationid AS dropoff_locationid,
       pulocationid AS pickup_locationid,
       dropoff_datetime,
       pickup_datetime,
       TRY_CAST(trunc(sr_flag) AS BIGINT) AS sr_flag
FROM fhv_trips
