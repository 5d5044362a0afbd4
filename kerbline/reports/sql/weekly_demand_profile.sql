WITH hours AS (
    SELECT locationid, isodow(pickup_datetime)::INTEGER AS iso_weekday, hour(pickup_datetime)::INTEGER AS pickup_hour,
           count(*) FILTER (service_type = 'Green') AS green_pickups,
           count(*) FILTER (service_type = 'Yellow') AS yellow_pickups,
           count(*) FILTER (service_type = 'FHV') AS fhv_pickups,
           count(*) AS pickups
    FROM $pooled_trips
    JOIN $known_zones ON locationid = pulocationid
    WHERE pickup_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (pickups), pickups / sum(pickups) OVER (PARTITION BY locationid) AS zone_share FROM hours
