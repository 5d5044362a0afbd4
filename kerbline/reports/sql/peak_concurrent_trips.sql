WITH trips AS (
    SELECT * FROM $pooled_trips
    WHERE dropoff_datetime > pickup_datetime AND dropoff_datetime <= pickup_datetime + INTERVAL 24 HOUR
),
moments AS (SELECT service_type, pickup_datetime AS moment, count(*) AS started FROM trips GROUP BY ALL),
loads AS (
    SELECT moments.*, count(*) AS under_way
    FROM moments
    JOIN (SELECT *, unnest(list_distinct([pickup_datetime::DATE, dropoff_datetime::DATE])) AS seen FROM trips) AS trips
        ON trips.service_type = moments.service_type AND seen = moment::DATE
        AND pickup_datetime <= moment AND moment < dropoff_datetime
    GROUP BY ALL
)
SELECT service_type, moment::DATE AS pickup_date, max(under_way) AS peak_trips,
       first(moment ORDER BY under_way DESC, moment) AS peak_time, sum(started)::BIGINT AS trips_started
FROM loads
GROUP BY ALL
