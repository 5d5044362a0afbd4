SELECT tripid, affiliated_base_number, dispatching_base_num, sr_flag,
       pickup_locationid, origin.borough AS pickup_borough, origin.zone AS pickup_zone,
       dropoff_locationid, destination.borough AS dropoff_borough, destination.zone AS dropoff_zone,
       pickup_datetime, dropoff_datetime
FROM $stg_fhv_trips
JOIN $known_zones AS origin ON origin.locationid = pickup_locationid
JOIN $known_zones AS destination ON destination.locationid = dropoff_locationid
