-- Both taxi staging models.
SELECT service_type,
       md5('=' || vendorid || '|' || coalesce('=' || pickup_datetime, '')) AS tripid,
       vendorid,
       ratecodeid,
       pulocationid AS pickup_locationid,
       dolocationid AS dropoff_locationid,
       pickup_datetime,
       dropoff_datetime,
       store_and_fwd_flag,
       TRY_CAST(trunc(passenger_count) AS BIGINT) AS passenger_count,
       TRY_CAST(trip_distance::VARCHAR AS DECIMAL(38, 9)) AS trip_distance,
       if(service_type = 'Yellow', 1, trip_type) AS trip_type,
       TRY_CAST(COLUMNS(['fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount'])::VARCHAR AS DECIMAL(38, 9)),
       TRY_CAST(if(service_type = 'Yellow', 0, ehail_fee)::VARCHAR AS DECIMAL(38, 9)) AS ehail_fee,
       TRY_CAST(COLUMNS(['improvement_surcharge', 'total_amount'])::VARCHAR AS DECIMAL(38, 9)),
       payment_type,
       CASE payment_type
           WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
           WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
       END AS payment_type_description,
       TRY_CAST(congestion_surcharge::VARCHAR AS DECIMAL(38, 9)) AS congestion_surcharge
FROM $numbered_taxi_trips
WHERE vendorid IS NOT NULL AND version_no = 1
