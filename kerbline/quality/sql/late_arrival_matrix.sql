WITH counts AS (
    SELECT service_type, date_trunc('month', pickup_datetime)::DATE AS pickup_month, source_month,
           date_diff('month', pickup_month, try_strptime(source_month, '%Y-%m'))::INTEGER AS months_late,
           count(*) AS trip_count
    FROM $pooled_trips
    WHERE pickup_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(trip_count) OVER (files ORDER BY source_month) / sum(trip_count) OVER files AS share_complete
FROM counts
WINDOW files AS (PARTITION BY service_type, pickup_month)
