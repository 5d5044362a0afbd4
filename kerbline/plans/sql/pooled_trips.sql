-- The trips of all three services, with their duration in whole seconds.
SELECT *, date_diff('second', date_trunc('second', pickup_datetime), date_trunc('second', dropoff_datetime)) AS duration
FROM (
    SELECT * FROM $pooled_taxi_trips
    UNION ALL BY NAME
    SELECT 'FHV' AS service_type, * FROM fhv_trips
)
