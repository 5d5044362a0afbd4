SELECT tripid, vendorid, service_type, ratecodeid,
       pickup_locationid, origin.borough AS pickup_borough, origin.zone AS pickup_zone,
       dropoff_locationid, destination.borough AS dropoff_borough, destination.zone AS dropoff_zone,
       trips.* EXCLUDE (tripid, vendorid, service_type, ratecodeid, pickup_locationid, dropoff_locationid)
FROM $staged_taxi_trips AS trips
JOIN $known_zones AS origin ON origin.locationid = pickup_locationid
JOIN $known_zones AS destination ON destination.locationid = dropoff_locationid
