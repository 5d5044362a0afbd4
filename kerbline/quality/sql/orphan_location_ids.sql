SELECT service_type, trip_end, locationid, count(*) AS trip_count,
       min(source_month) AS first_source_month, max(source_month) AS last_source_month
FROM (
    SELECT *, unnest(['pickup', 'dropoff']) AS trip_end, unnest([pulocationid, dolocationid]) AS locationid
    FROM $pooled_trips
)
WHERE locationid IS NOT NULL AND locationid NOT IN (SELECT locationid FROM zone_lookup)
GROUP BY ALL
