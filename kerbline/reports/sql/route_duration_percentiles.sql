SELECT pulocationid, dolocationid, count(*) AS trip_count,
       list_sort(list(duration))[ceil(count(*) / 2)::BIGINT] AS median_seconds,
       list_sort(list(duration))[ceil(9 * count(*) / 10)::BIGINT] AS p90_seconds,
       max(duration) AS max_seconds
FROM $pooled_trips
JOIN $known_zones AS origin ON origin.locationid = pulocationid
JOIN $known_zones AS destination ON destination.locationid = dolocationid
WHERE duration > 0
GROUP BY ALL
