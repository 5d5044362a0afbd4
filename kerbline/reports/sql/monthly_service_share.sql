WITH counts AS (
    SELECT date_trunc('month', pickup_datetime)::DATE AS pickup_month, pickup_borough, service_type,
           count(*) AS trip_count
    FROM (SELECT * FROM $fact_trips UNION ALL BY NAME SELECT 'FHV' AS service_type, * FROM $fact_fhv_trips)
    WHERE pickup_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY pickup_month, pickup_borough) AS trip_share FROM counts
