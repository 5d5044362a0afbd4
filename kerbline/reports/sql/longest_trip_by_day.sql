SELECT day(pickup_datetime)::INTEGER AS pickup_day, max(duration) / 3600 AS duration_longest_hours
FROM $pooled_trips
WHERE service_type = 'FHV' AND duration IS NOT NULL
GROUP BY ALL
ORDER BY duration_longest_hours DESC, pickup_day
LIMIT 4
