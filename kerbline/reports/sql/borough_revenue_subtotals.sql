SELECT CASE WHEN grouping(pickup_zone) = 0 THEN 'zone' WHEN grouping(pickup_borough) = 0 THEN 'borough'
            WHEN grouping(service_type) = 0 THEN 'service' ELSE 'all' END AS grain,
       service_type, pickup_borough, pickup_zone,
       count(*) AS trip_count, sum(total_amount) AS total_amount, sum(tip_amount) AS tip_amount
FROM $fact_trips
GROUP BY ROLLUP (service_type, pickup_borough, pickup_zone)
HAVING count(*) > 0
