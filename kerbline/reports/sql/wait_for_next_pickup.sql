WITH pickups AS (
    SELECT pulocationid AS locationid, date_trunc('second', pickup_datetime) AS picked_up
    FROM $pooled_taxi_trips
    WHERE pickup_datetime IS NOT NULL
),
arrivals AS (
    SELECT locationid, date_trunc('second', dropoff_datetime) AS dropped_off
    FROM $pooled_taxi_trips
    JOIN $known_zones ON locationid = dolocationid
    WHERE dropoff_datetime IS NOT NULL
),
waits AS (
    SELECT arrivals.*, date_diff('second', dropped_off, picked_up) AS wait
    FROM arrivals
    ASOF LEFT JOIN pickups ON pickups.locationid = arrivals.locationid AND dropped_off < picked_up
)
SELECT locationid, hour(dropped_off)::INTEGER AS dropoff_hour, count(*) AS dropoffs,
       count(*) FILTER (wait <= 3600) AS followed, avg(wait) FILTER (wait <= 3600) AS avg_wait_seconds
FROM waits
GROUP BY ALL
