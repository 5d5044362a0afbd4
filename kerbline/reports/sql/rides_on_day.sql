SELECT 15 AS day_of_month, count(*) AS total_rides FROM fhv_trips WHERE day(pickup_datetime) = 15
