SELECT service_type, vendorid, pickup_datetime, count(*) AS row_count,
       count(DISTINCT content) AS versions,
       count(DISTINCT (pulocationid, dolocationid, dropoff_datetime)) AS routes,
       CASE WHEN versions = 1 THEN 'copies' WHEN routes = 1 THEN 'revised' ELSE 'different_trips' END AS conflict,
       min(source_month) AS first_source_month, max(source_month) AS last_source_month
FROM (SELECT *, row(*COLUMNS(* EXCLUDE (source_month))) AS content FROM $pooled_taxi_trips)
WHERE vendorid IS NOT NULL AND pickup_datetime IS NOT NULL
GROUP BY service_type, vendorid, pickup_datetime
HAVING count(*) > 1
