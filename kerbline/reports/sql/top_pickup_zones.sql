SELECT count(*) AS location_count, pulocationid, locationid, borough, zone, service_zone
FROM fhv_trips
JOIN zone_lookup ON locationid = pulocationid
GROUP BY ALL
ORDER BY location_count DESC, pulocationid
LIMIT 5
